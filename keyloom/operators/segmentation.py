"""Word segmentation of Han text by forward maximum matching against a lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrays import int_array_sql
from keyloom.functions.tokenizers import LETTER, words
from keyloom.operators.lookup import lookup_join
from keyloom.operators.partitioning import by_id
from keyloom.storage import checkpoint

_HAN = rf"[{LETTER}&&\p{{IsHan}}]"
_NON_HAN = rf"[{LETTER}&&\P{{IsHan}}]"

# Sort candidates by position, longest first, and take each that starts where the last match ended.
_GREEDY_MATCH_SQL = """
    aggregate(
        sort_array(collect_list(struct(start, -steps AS back, word))),
        named_struct('next', 0, 'tokens', cast(array() AS array<string>)),
        (walk, found) -> if(
            found.start = walk.next,
            named_struct('next', found.start - found.back,
                         'tokens', array_append(walk.tokens, found.word)),
            walk),
        walk -> walk.tokens)
"""


def segment(
    texts: DataFrame, lexicon: DataFrame, text_col: str = "keyword"
) -> DataFrame:
    """Tokenize lowercased texts into ``(id, tokens)``, segmenting Han runs with ``lexicon``.

    A run of non-Han letters is one token. Han runs are segmented left to right: the next token is
    the longest lexicon ``word`` at that position, or a single character if none matches. The
    lexicon is joined rather than loaded into memory, so its size and word length are not limited.
    """
    is_han_word = F.col("word").rlike(rf"\A{_HAN}{{2,}}\z")
    han_words = checkpoint(
        lexicon.where(is_han_word).selectExpr("word", "true AS known").distinct()
    )
    # Safe to collect: k distinct word lengths require at least k*k/2 characters in the lexicon.
    [(lengths,)] = han_words.agg(F.collect_set(F.length("word"))).collect()
    has_han = F.coalesce(F.col(text_col).rlike(_HAN), F.lit(False))
    han_texts = by_id(texts.where(has_han).select("id", text_col))
    segmented = (
        lookup_join(
            _generate_candidate_tokens(han_texts, text_col, sorted([1, *lengths])),
            han_words,
            ["word"],
            "left",
        )
        .where("known OR steps = 1")
        .groupBy("id")
        .agg(F.expr(_GREEDY_MATCH_SQL).alias("tokens"))
    )
    return segmented.union(texts.where(~has_han).select("id", words(text_col)))


def _generate_candidate_tokens(
    texts: DataFrame, text_col: str, lengths: list[int]
) -> DataFrame:
    """Return ``(id, start, steps, word)`` for every candidate token.

    A step is one Han character or one whole run of non-Han letters.
    """
    lookahead_pattern = (
        rf"(?=({_HAN}{{1,{lengths[-1]}}}|{_NON_HAN}+))(?:{_HAN}|{_NON_HAN}+)"
    )
    windows = F.regexp_extract_all(F.lower(text_col), F.lit(lookahead_pattern), 1)
    candidates_sql = f"""
        if(is_han,
           transform(filter({int_array_sql(lengths)}, n -> n <= length(ahead)),
                     n -> struct(n AS steps, substring(ahead, 1, n) AS word)),
           array(struct(1 AS steps, ahead AS word)))
    """
    return (
        texts.select("id", F.posexplode(windows).alias("start", "ahead"))
        .withColumn("is_han", F.col("ahead").rlike(rf"\A{_HAN}"))
        .selectExpr("id", "start", f"inline({candidates_sql})")
    )
