"""Column expressions for cleaning, tagging and labelling review text.

All functions return ``Column`` objects built from Spark's built-in functions,
so they run inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import taxonomy as tx

# Unicode white space as Python's str.isspace sees it (Java's White_Space
# property plus the four information separators U+001C..U+001F).
WS_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Maximal runs of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(c: str | Column) -> Column:
    """True for a non-null value that is empty after stripping white space."""
    return _col(c).isNotNull() & (F.length(strip_ws(c)) == 0)


def normalize_text(c: str | Column) -> Column:
    """Lower-case, collapse Unicode white-space runs to one space, strip."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), f"{WS_CLASS}+", " "))


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text read as a decimal number, else null (NaN, commas, words...)."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_review_date(c: str | Column) -> Column:
    """Date of yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, MM/dd/yyyy or ISO yyyy-MM-ddTHH:mm:ss[.SSS]Z."""
    s = _col(c)

    def ts(fmt: str) -> Column:
        return F.to_date(F.try_to_timestamp(s, F.lit(fmt)))

    return (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), ts("yyyy-MM-dd"))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), ts("yyyy-MM-dd HH:mm:ss"))
        .when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), ts("MM/dd/yyyy"))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"), ts("yyyy-MM-dd'T'HH:mm:ss'Z'"))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"),
              ts("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    )


def combined_text(title: str | Column = "review_title", text: str | Column = "review_text") -> Column:
    """Title, a space and text, nulls as empty strings."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(text), F.lit("")))


def _any_contains(c: Column, words: Iterable[str]) -> Column:
    cond = None
    for w in words:
        e = c.contains(w)
        cond = e if cond is None else (cond | e)
    return cond if cond is not None else F.lit(False)


def theme_hits(norm: Column, keywords: dict[str, list[str]] | None = None) -> Column:
    """Themes (dictionary order) having a keyword inside ``norm``; may be empty."""
    keywords = keywords or tx.FEATURE_KEYWORDS
    return F.array_compact(F.array(*[F.when(_any_contains(norm, kws), F.lit(theme))
                                     for theme, kws in keywords.items()]))


def or_general(themes: Column) -> Column:
    """The theme list, or ['general'] when it is empty."""
    return F.when(F.size(themes) == 0, F.array(F.lit(tx.GENERAL_TAG))).otherwise(themes)


def tag_features(norm: Column, keywords: dict[str, list[str]] | None = None) -> Column:
    """Themes (dictionary order) with a keyword inside ``norm``; ['general'] if none."""
    return or_general(theme_hits(norm, keywords))


def count_words_present(norm: Column, words: Sequence[str]) -> Column:
    """How many of ``words`` occur as substrings of ``norm``."""
    total = F.lit(0)
    for w in dict.fromkeys(words):
        total = total + norm.contains(w).cast("int")
    return total


def sentiment_label(norm: Column, rating: str | Column = "rating") -> Column:
    """negative / positive / mixed from rating and word counts; null rating passes no test."""
    r = _col(rating)
    pos = count_words_present(norm, tx.POSITIVE_WORDS)
    neg = count_words_present(norm, tx.NEGATIVE_WORDS)
    return (
        F.when((r <= 2) | (neg > pos), F.lit("negative"))
        .when((r >= 4) & (pos >= neg), F.lit("positive"))
        .otherwise(F.lit("mixed"))
    )


def sentiment_from_rating(rating: str | Column = "rating") -> Column:
    """Rating-only label: <=2 negative, ==3 mixed, else positive."""
    r = _col(rating)
    return F.when(r <= 2, F.lit("negative")).when(r == 3, F.lit("mixed")).otherwise(F.lit("positive"))


def is_negative_or_mixed(c: str | Column = "sentiment_label") -> Column:
    return F.coalesce(_col(c).isin(*tx.NEGATIVE_OR_MIXED), F.lit(False))


def display_theme(c: str | Column) -> Column:
    """Readable theme name: fixed names for compound themes, else title case."""
    t = _col(c)
    expr = F.initcap(F.replace(t, F.lit("_"), F.lit(" ")))
    for theme, name in reversed(tx.THEME_DISPLAY.items()):
        expr = F.when(t == theme, F.lit(name)).otherwise(expr)
    return expr


def display_product(brand: str | Column, product: str | Column) -> Column:
    """Product name prefixed by its brand unless it already starts with it (case-blind)."""
    b, p = _col(brand), _col(product)
    return F.when(F.startswith(F.lower(p), F.lower(b)), p).otherwise(F.concat(b, F.lit(" "), p))


def first_rule(c: Column, rules: Sequence[tuple[Sequence[str], str]]) -> Column:
    """Value of the first (words, value) rule whose word is a substring of ``c``."""
    expr = None
    default = None
    for words, value in rules:
        if not words:
            default = F.lit(value)
            continue
        cond = _any_contains(c, words)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return default
    return expr.otherwise(default) if default is not None else expr


def contains_any_phrase(c: Column, phrases: Sequence[str]) -> Column:
    return _any_contains(c, phrases)


def format_double(c: str | Column) -> Column:
    """Python-style text of a double: 4.0, 3.5, nan for null."""
    v = _col(c)
    s = v.cast("string")
    # Spark prints whole doubles as "4.0" and large/small ones in E-notation;
    # ratings are small decimals, so the plain cast matches str(float).
    return F.coalesce(s, F.lit("nan"))


def tokens(c: str | Column, stop_words: Sequence[str] | None = None) -> Column:
    """Lower-cased runs of 2+ letters/digits/_ with stop words removed."""
    toks = F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)
    sw = list(stop_words) if stop_words is not None else tx.english_stop_words()
    if not sw:
        return toks
    # A long IN list becomes a hash-set lookup (InSet), not a scan per token.
    return F.filter(toks, lambda x: ~x.isin(*sw))


def uni_and_bigrams(toks: Column) -> Column:
    """Unigrams followed by adjacent pairs joined by a space."""
    bigrams = F.when(
        F.size(toks) > 1,
        F.transform(F.sequence(F.lit(1), F.size(toks) - 1),
                    lambda i: F.concat(F.element_at(toks, i), F.lit(" "), F.element_at(toks, i + 1))),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, bigrams)


def explode_items(c: str | Column) -> Column:
    """Explode an array column into one row per item.

    Uses the outer form: plain ``explode`` makes the optimizer infer a
    ``size(array) > 0`` filter that re-inlines the whole array expression
    below the projection that computed it once. Callers drop the null item.
    """
    return F.explode_outer(_col(c))


def normalize_question(c: str | Column) -> Column:
    """Lower-case; characters other than a-z, 0-9, white space and '/' to spaces; collapse; strip."""
    low = F.lower(_col(c))
    kept = F.regexp_replace(low, r"[^a-z0-9\s/]", " ")
    return F.trim(F.regexp_replace(kept, r"\s+", " "))


def parse_tag_string(c: str | Column) -> Column:
    """Theme list from a serialised tag string: list literal, pipe list or single value."""
    s = _col(c)
    item = r"""\s*(?:'[^']*'|"[^"]*")\s*"""
    list_literal = rf"^\s*\[(?:{item}(?:,{item})*,?)?\s*\]\s*$"
    inner = F.regexp_extract(s, r"^\s*\[(.*)\]\s*$", 1)
    items = F.regexp_extract_all(inner, F.lit(r"""'([^']*)'|"([^"]*)\""""), 0)
    unquoted = F.transform(items, lambda x: F.substring(x, 2, F.length(x) - 2))
    piped = F.filter(F.transform(F.split(s, r"\|"), lambda x: strip_ws(x)), lambda x: x != "")
    return (
        F.when(s.isNull(), F.array(F.lit(tx.GENERAL_TAG)))
        .when(s.rlike(list_literal), unquoted)
        .when(s.contains("|"), piped)
        .otherwise(F.array(s))
    )


def utc_date(instant: str) -> F.Column:
    """Calendar date of a timestamp column in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))
