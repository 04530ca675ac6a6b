"""Quality rules on documents, with verdicts on the hosts they come from.

Every document is measured and held against two rules: too few words, or too
much repetition. A host (by default the ``source`` column) whose documents
mostly fail is rejected as a whole. Small hosts are judged with care: each
host's failure rate is shrunk towards the rate of all hosts by a beta prior
whose strength is estimated from how much the hosts differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize, with_scalars
from shoplens.llm.batches import ROW, add_text_columns
from shoplens.llm.words import is_space, mix, span_hashes, split_words, text_slices, window_hashes

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """The values that occur more than once."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def measure_texts(texts: pa.Array) -> list[pa.Array]:
    """The columns of MEASURES for each text.

    Words are runs of non-space bytes. ``word_chars`` counts their code
    points; ``n_dup_lines`` counts lines holding a word that equal an earlier
    line of the text; ``n_repeat_words`` counts words inside a run of five
    words that occurs at least twice in the text.
    """
    parts = []
    for _, data, bounds in text_slices(texts):
        words = split_words(data, bounds, lower=False)
        count = len(bounds) - 1
        salt = mix(np.arange(count) + 1)
        n_words = np.diff(words.first)
        word_chars = _per_text(~is_space(data) & ((data & 0xC0) != 0x80), bounds)
        n_symbols = _per_text(_SYMBOL[data], bounds)

        at, windows = window_hashes(words, REPEAT_WINDOW)
        keys = windows ^ salt[words.doc[at]]
        repeated = _repeats(keys)
        n_repeat = np.zeros(count, dtype=np.int64)
        if len(repeated):
            hit = at[np.isin(keys, repeated)]
            edge = np.bincount(hit, minlength=len(words.hash) + 1) - np.bincount(
                hit + REPEAT_WINDOW, minlength=len(words.hash) + 1
            )
            n_repeat = _per_text(np.cumsum(edge)[:-1] > 0, words.first)

        breaks = np.flatnonzero(data == 10)
        start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
        end = np.sort(np.concatenate([breaks, bounds[1:]]))
        line_doc = np.repeat(np.arange(count), _per_text(data == 10, bounds) + 1)
        worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        start, end, line_doc = start[worded], end[worded], line_doc[worded]
        lines = span_hashes(data, start, end) ^ salt[line_doc]
        again = np.ones(len(lines), dtype=bool)
        again[np.unique(lines, return_index=True)[1]] = False
        n_dup = np.bincount(line_doc[again], minlength=count)
        parts.append(np.stack([n_words, word_chars, n_symbols, n_dup, n_repeat]))
    table = np.concatenate(parts, axis=1) if parts else np.empty((5, 0), dtype=np.int64)
    return [pa.array(column.astype(np.int64)) for column in table]


def fails_rules(min_words: int = 10, max_repeat_percent: int = 20) -> F.Column:
    """The verdict on a document alone, from its measures."""
    return (F.col("n_words") < min_words) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(max_repeat_percent) * F.col("n_words")
    )


def host_rates(judged: DataFrame, host: F.Column) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior fitted to all hosts.

    Expects a boolean column ``base_failed``. The prior's mean is the overall
    rate; its strength follows from the spread of the host rates beyond what
    chance explains (method of moments), between 1 and 10,000 documents.
    Returns host, n_docs, n_failed, shrunk_rate. Rows without a host are left
    out.
    """
    hosts = (
        judged.select(host.alias("host"), F.col("base_failed").cast("long").alias("failed"))
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("failed").alias("n_failed"))
    )
    hosts = materialize(hosts, "host-failures")
    rate = F.col("n_failed") / F.col("n_docs")
    totals = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("inverse_size"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    excess = F.col("spread") - chance * F.col("inverse_size")
    strength = F.when(excess > 0, chance / excess - 1).otherwise(F.lit(10_000.0))
    prior = totals.select("mean", F.greatest(F.lit(1.0), F.least(strength, F.lit(10_000.0))).alias("strength"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    return with_scalars(hosts, prior).select("host", "n_docs", "n_failed", shrunk.alias("shrunk_rate"))


def judge_documents(
    docs: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = 0.5, drop_text: bool = False
) -> DataFrame:
    """Measure documents and give each a verdict that heeds its host.

    Returns the rows of ``docs`` in the struct ``row`` beside the measures,
    ``base_failed`` and ``kept``. A document is kept if it passes the rules and
    its host's shrunk failure rate is at most ``max_host_rate``. A NULL text
    has no words and fails; a NULL host rejects nothing; repeated rows are
    judged alike.

    The texts are read twice, once for the host rates and once for the
    result, unless ``drop_text`` is set: then the measures are stored between.
    """
    judged = add_text_columns(docs, measure_texts, MEASURES, text, drop_text).withColumn("base_failed", fails_rules())
    if drop_text:
        judged = materialize(judged, "document-measures")
    source = F.col(f"{ROW}.`{host}`")
    rejected = host_rates(judged, source).filter(F.col("shrunk_rate") > max_host_rate).select("host")
    # Written out so that the planner knows its size before it chooses how to join.
    rejected = materialize(rejected.withColumn("host_rejected", F.lit(True)), "rejected-hosts")
    return (
        judged.join(rejected, source == F.col("host"), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("host_rejected").isNull())
        .drop("host", "host_rejected")
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass the rules and come from hosts that mostly do, unchanged."""
    return judge_documents(docs, text, host).filter("kept").select(f"{ROW}.*")
