"""Scratch tables: deleted at the end of their block, kept results stay readable."""

import os

from opinari.session import shared_dir
from opinari.sources.scratch import stored, temporary_tables


def folders(spark):
    base = shared_dir(spark).removeprefix("file:") + "/scratch"
    return set(os.listdir(base)) if os.path.isdir(base) else set()


def test_only_kept_tables_outlive_their_block(spark):
    before = folders(spark)
    outside = stored(spark.range(3), "outside")
    with temporary_tables(spark) as keep:
        inner = stored(spark.range(5), "inner")
        with temporary_tables(spark) as keep_inner:
            nested = keep_inner(stored(inner.where("id > 1"), "gone"), "nested")
        assert nested.count() == 3
        result = keep(nested.where("id > 2"), "result")
    assert outside.count() == 3 and result.count() == 2
    left = folders(spark) - before
    assert sorted(x.split("-")[0] for x in left) == ["outside", "result"]


def test_tables_are_deleted_after_an_error(spark):
    before = folders(spark)
    try:
        with temporary_tables(spark):
            stored(spark.range(2), "inner")
            raise KeyError("stop")
    except KeyError:
        pass
    assert folders(spark) == before
