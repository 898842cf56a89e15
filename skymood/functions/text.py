"""Text expressions for post cleaning, all native Spark ``Column`` expressions.

The same regular expressions also exist as SQL text (``*_sql`` functions) so
that the sentiment pipeline can carry the cleaning chain inside a saveable
``SQLTransformer`` stage; tests check that both forms agree.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from skymood.functions.lexicon import ALL_TERMS, NEGATIVE_TERMS, POSITIVE_TERMS

# Java regular expressions, evaluated on the JVM by regexp_replace.
LINE_BREAK_RUN = "[\\r\\n]+"
LINE_BREAK_OR_COMMA_RUN = "[\\r\\n,]+"
RETWEET_PREFIX = "^RT"
CONTROL_OR_SPACE_EDGES = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"
LINK = "https?://[^ \\t\\n\\x0B\\f\\r]*"
# An '@' that doesn't follow a letter or digit of any script or '_', and the
# ASCII word characters after it.
MENTION = "\\B@\\w*"
STRETCHED_LETTER = "([a-z])\\1+"
NOT_WORD_OR_SPACE = "[^a-z0-9 \\t\\n\\x0B\\f\\r]"
SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

URL_TOKEN = "URL"
USER_TOKEN = "USERNAME"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_text(text: Column | str, commas: bool = False) -> Column:
    """Replace each run of CR/LF (and commas, for located lines) by one space."""
    pattern = LINE_BREAK_OR_COMMA_RUN if commas else LINE_BREAK_RUN
    return F.regexp_replace(_col(text), pattern, " ")


def strip_retweet(text: Column | str) -> Column:
    """Drop one leading ``RT`` (no word boundary), then strip chars <= U+0020."""
    no_rt = F.regexp_replace(_col(text), RETWEET_PREFIX, "")
    return F.regexp_replace(no_rt, CONTROL_OR_SPACE_EDGES, "")


def reduce_features(text: Column | str, url_token: str = URL_TOKEN,
                    user_token: str = USER_TOKEN) -> Column:
    """Lower-case; links -> URL; mentions -> USERNAME; stretched letters -> two."""
    lowered = F.lower(_col(text))
    linked = F.regexp_replace(lowered, LINK, url_token)
    mentioned = F.regexp_replace(linked, MENTION, user_token)
    return F.regexp_replace(mentioned, STRETCHED_LETTER, "$1$1")


def sanitize(text: Column | str) -> Column:
    """Keep a-z, 0-9 and white space; squeeze white space to one space; trim."""
    kept = F.regexp_replace(_col(text), NOT_WORD_OR_SPACE, "")
    return F.trim(F.regexp_replace(kept, SPACE_RUN, " "))


def clean_text(text: Column | str) -> Column:
    """The full cleaning chain: ``sanitize(reduce_features(text))``."""
    return sanitize(reduce_features(text))


def default_stop_words() -> list[str]:
    """Spark's standard English stop-word list (includes 'not')."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(clean: Column | str) -> Column:
    """Split a cleaned text at spaces; null reads as '' and gives ['']."""
    return F.split(F.coalesce(_col(clean), F.lit("")), " ")


def remove_stop_words(tokens: Column | str, stop_words: list[str] | None = None) -> Column:
    """Drop tokens in the stop list (case-insensitive); keeps order and repeats."""
    words = [w.lower() for w in (stop_words if stop_words is not None else default_stop_words())]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def model_terms(text: Column | str, stop_words: list[str] | None = None) -> Column:
    """Terms the sentiment model sees for a raw text (null text reads as '')."""
    return remove_stop_words(tokenize(clean_text(F.coalesce(_col(text), F.lit("")))), stop_words)


def contains_any(text: Column | str, terms) -> Column:
    """True when the text holds any term as a case-sensitive substring; null -> False.

    The single-code-point terms (the emoji) are tested in one pass by
    deleting them with ``translate`` and comparing lengths; the few longer
    terms by plain substring search. The cost per text does not grow with
    the number of emoji and the generated code stays small.
    """
    c = _col(text)
    singles = "".join(sorted({t for t in terms if len(t) == 1}))
    tests = [F.length(F.translate(c, singles, "")) < F.length(c)] if singles else []
    tests += [c.contains(t) for t in terms if len(t) != 1]
    hit = tests[0]
    for t in tests[1:]:
        hit = hit | t
    return F.coalesce(hit, F.lit(False))


def replace_terms(text: Column | str, terms=ALL_TERMS, by: str = " ") -> Column:
    """The text with every term replaced; where terms overlap, longer ones go first."""
    out = _col(text)
    for term in sorted((t for t in set(terms) if len(t) != 1), key=lambda t: (-len(t), t)):
        out = F.replace(out, F.lit(term), F.lit(by))
    singles = "".join(sorted({t for t in terms if len(t) == 1}))
    return F.translate(out, singles, by * len(singles)) if singles else out


def has_positive(text: Column | str, terms=POSITIVE_TERMS) -> Column:
    """True when the text holds a positive emoticon term."""
    return contains_any(text, terms)


def has_negative(text: Column | str, terms=NEGATIVE_TERMS) -> Column:
    """True when the text holds a negative emoticon term."""
    return contains_any(text, terms)


def emoticon_label(text: Column | str, positive=POSITIVE_TERMS, negative=NEGATIVE_TERMS) -> Column:
    """1.0 for only-positive text, 0.0 for only-negative, null for mixed or none."""
    pos, neg = contains_any(text, positive), contains_any(text, negative)
    return F.when(pos & ~neg, F.lit(1.0)).when(neg & ~pos, F.lit(0.0))


# --- SQL text of the same chain, for saveable SQLTransformer stages ---------

def sql_literal(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_text_sql(column: str, url_token: str = URL_TOKEN, user_token: str = USER_TOKEN) -> str:
    """SQL expression equal to ``clean_text(column)`` with null read as ''."""
    e = f"lower(coalesce(`{column}`, ''))"
    e = f"regexp_replace({e}, {sql_literal(LINK)}, {sql_literal(url_token)})"
    e = f"regexp_replace({e}, {sql_literal(MENTION)}, {sql_literal(user_token)})"
    e = f"regexp_replace({e}, {sql_literal(STRETCHED_LETTER)}, '$1$1')"
    e = f"regexp_replace({e}, {sql_literal(NOT_WORD_OR_SPACE)}, '')"
    e = f"trim(regexp_replace({e}, {sql_literal(SPACE_RUN)}, ' '))"
    return e


def tokens_sql(column: str) -> str:
    """SQL expression giving the token array of a raw text column."""
    return f"split({clean_text_sql(column)}, ' ')"


# --- terms that keep negation ------------------------------------------------

NEGATION = "not"
NEGATED_PREFIX = "not_"
_NOT_MARK = "!"  # cleaned tokens hold letters and digits only


def marked_tokens_sql(column: str, stop_words: list[str] | None = None) -> str:
    """SQL expression giving the tokens without stop words, but with a mark for each negation."""
    words = ", ".join(sql_literal(w.lower()) for w in (stop_words if stop_words is not None else default_stop_words()))
    marked = (f"transform({tokens_sql(column)}, t -> CASE WHEN t = '{NEGATION}' THEN '{_NOT_MARK}' "
              f"WHEN lower(t) NOT IN ({words}) THEN t END)")
    return f"filter({marked}, t -> t IS NOT NULL)"


def negated_terms_sql(marked: str) -> str:
    """SQL expression that joins each negation to the term after it (``not_happy``).

    A negation counts up to the next term that isn't a stop word; one without
    such a term is dropped.
    """
    return (f"filter(zip_with({marked}, concat(array(''), {marked}), (t, before) -> CASE WHEN t <> '{_NOT_MARK}' "
            f"THEN if(before = '{_NOT_MARK}', concat('{NEGATED_PREFIX}', t), t) END), t -> t IS NOT NULL)")
