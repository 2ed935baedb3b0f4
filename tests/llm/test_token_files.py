"""Round trips through the token files, against the tokenizer on whole texts."""

import glob
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from opinari.llm import token_files, tokens
from opinari.sources.scratch import new_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n", "a  b\n\nc", "Don't STOP", "été ́x", "İstanbul ΣΑΣ x y", "tab\tand\x0bfeed",
       "<|endoftext|> in<|startoftext|>side", "<|ENDOFTEXT|> A", "mark \x01 and\x01x", "日本語の 😀🚀 12345", "x" * 70000]


def plain(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [1]


def test_word_by_word_equals_whole_text(monkeypatch, prose):
    texts = ODD + [" ".join(prose(n)).title() + ". 42's" for n in (1, 5, 300)]
    monkeypatch.setattr(tokens, "MAX_WORDS", 50)
    enc = tokens.WordEncoder(PATH)
    for part in (texts, texts[3:9], texts[::-1]):
        ids, bounds = enc.encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [plain(t) for t in part]


def test_words_that_come_back_stay_known(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 50)
    enc, sent = tokens.WordEncoder(PATH), []
    learn = enc._learn
    monkeypatch.setattr(enc, "_learn", lambda words: (sent.extend(words), learn(words)))
    for n in range(20):
        text = " ".join(["common", "words", "return", *(f"rare{n}x{i}" for i in range(10))])
        assert enc.encode(pa.array([text]))[0].tolist() == plain(text)
    assert len(sent) == len(set(sent)) == 203


def test_words_with_the_same_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(tokens.textarrays, "byte_hashes", lambda data, begin, end: (end - begin).astype(np.uint64))
    monkeypatch.setattr(tokens, "MAX_WORDS", 12)
    enc = tokens.WordEncoder(PATH)
    for text in ("red cat sat", "cat red mat on", "on it sat red", "seven words of one column and more", "mat cat it"):
        assert enc.encode(pa.array([text]))[0].tolist() == plain(text)


@pytest.mark.parametrize("capital", ["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a", "J\u0323\u030c"])
def test_capitals_with_combining_marks(capital):
    texts = [f"In {capital}ena", "Plain TEXT"]
    ids, bounds = tokens.WordEncoder(PATH).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [plain(t) for t in texts]


def test_files_hold_all_documents_in_order(spark, corpus, prose, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_TOKENS", 200)
    texts = ODD + [" ".join(prose(random.Random(n).randint(0, 90))) for n in range(200)]
    ids = list(range(1000, 1000 + 3 * len(texts), 3))
    random.Random(1).shuffle(ids)
    folder = new_folder(spark, "tokens")
    index = token_files.write_token_files(corpus(texts, ids).repartition(5), folder, PATH)
    rows = {r.doc_id: r for r in token_files.read_documents(index, folder).collect()}
    start = 0
    for i, text in sorted(zip(ids, texts)):
        want = plain(text)
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert (rows[i].start, rows[i].n_tokens) == (start, len(want))
        start += len(want)
    some = token_files.read_documents(index.where("doc_id % 7 = 0"), folder).collect()
    assert {r.doc_id for r in some} == {i for i in ids if i % 7 == 0}


def test_damage_is_noticed_and_other_tools_can_read(spark, corpus, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    index = token_files.write_token_files(corpus(["one two three " * 50]), folder, PATH)
    name, = glob.glob(f"{tmp_path}/tokens/*.zst")
    with open(name, "rb") as f:
        content = f.read()
    whole = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert np.frombuffer(whole, "<u2").tolist() == plain("one two three " * 50)
    # Deliberately corrupted for the test: the checksum in the seek table no longer fits.
    broken = content[:-13] + struct.pack("<I", 12345) + content[-9:]
    with open(name, "wb") as f:
        f.write(broken)
    with pytest.raises(Exception, match="checksum"):
        token_files.read_documents(index, folder).collect()


def test_empty_table(spark, corpus):
    folder = new_folder(spark, "tokens")
    assert token_files.write_token_files(corpus([]), folder, PATH).count() == 0
