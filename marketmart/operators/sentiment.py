"""Word-list sentiment scoring of free text, as one distributed aggregation.

Each message is lower-cased and split into letter runs.  A token that is a lexicon term
with a polarity contributes that polarity; when the token just before it is a term with
a multiplier, the polarity is multiplied by it and clamped to [-1, 1].  The score is the
exact mean of the contributions (0 when there are none), computed in decimal so that the
label thresholds at +/-0.1 are judged exactly; the reported score is rounded to 4
places, ties to even.  Null or white-space-only text scores 0.0 and is 'Neutral'.

Plan: tokens are exploded with their predecessor, both lexicon halves are joined by
broadcast (after a size check), and the contributions are summed per key.  Partial
aggregation collapses the tokens of a message inside its map task, so the only shuffle
carries about one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.text import is_blank, word_tokens
from marketmart.operators.frames import small_lookup

POSITIVE_ABOVE = "0.1"
NEGATIVE_BELOW = "-0.1"
# Lexicon values are held with 8 decimals, so products and sums stay exact.
WEIGHT = "decimal(12,8)"


def score_messages(df: DataFrame, lexicon: DataFrame, keys: Sequence[str],
                   text_col: str) -> DataFrame:
    """One row per distinct ``keys`` with ``sentiment_label`` and ``sentiment_score``.

    Rows sharing a key must carry the same text (as copies of one export line do);
    copies then add equal weight to sum and count and leave the mean unchanged.
    ``lexicon`` has columns term, polarity, multiplier (one of the two set).
    """
    keys = list(keys)
    text = F.col(text_col)
    tokens = F.when(is_blank(text), F.array().cast("array<string>")).otherwise(word_tokens(text))
    # Tokens are projected once; each token is then paired with its predecessor.
    toks = F.col("_toks")
    pairs = F.transform(toks, lambda t, i: F.struct(
        t.alias("tok"), F.when(i > 0, F.get(toks, i - 1)).alias("prev")))
    exploded = (df.select(*keys, tokens.alias("_toks"))
                .select(*keys, F.explode_outer(pairs).alias("p"))
                .select(*keys, F.col("p.tok").alias("tok"), F.col("p.prev").alias("prev")))

    terms = lexicon.select(F.lower("term").alias("term"), "polarity", "multiplier")
    polar = small_lookup(terms.filter(F.col("polarity").isNotNull())
                         .select(F.col("term").alias("tok"),
                                 F.col("polarity").cast(WEIGHT).alias("polarity")))
    mods = small_lookup(terms.filter(F.col("multiplier").isNotNull())
                        .select(F.col("term").alias("prev"),
                                F.col("multiplier").cast(WEIGHT).alias("multiplier")))

    weighted = (exploded.join(polar, "tok", "left").join(mods, "prev", "left")
                .select(*keys, F.when(F.col("multiplier").isNull(), F.col("polarity"))
                        .otherwise(F.least(F.lit(1), F.greatest(
                            F.lit(-1), F.col("polarity") * F.col("multiplier"))))
                        .alias("w")))
    sums = weighted.groupBy(*keys).agg(F.sum("w").alias("_sum"), F.count("w").alias("_n"))
    n = F.col("_n").cast("decimal(20,0)")
    s = F.col("_sum")
    label = (F.when(F.col("_n") == 0, F.lit("Neutral"))
             .when(s > F.lit(POSITIVE_ABOVE).cast("decimal(3,1)") * n, "Positive")
             .when(s < F.lit(NEGATIVE_BELOW).cast("decimal(3,1)") * n, "Negative")
             .otherwise("Neutral"))
    score = F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(
        F.bround(s / n, 4).cast("double"))
    return sums.select(*keys, label.alias("sentiment_label"), score.alias("sentiment_score"))
