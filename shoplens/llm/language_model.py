"""Score texts with a hashed maximum-entropy language model.

The probability of a word given the words before it has two factors, both
log-linear in features of the history.

* The word's class: a softmax over classes, with a weight row for the last
  word, for the last two words together, and for the word before the last alone
  (a skip). The rows lie in a table that features reach by hash; gradient
  updates train it.
* The word within its class: every word has a weight for itself, whose best fit
  is its smoothed share of the class, and one more for each last word that it
  followed in training. Under an exponential prior the best fit of the latter
  has a closed form: seen pairs lose a constant discount, and the other words of
  the class share what is left.

All weights that a token needs depend on its last word, so the model is cut
into parts by last word. Each part learns from and scores its own tokens, in
parallel with all others, and holds about PART_TOKENS tokens: a larger corpus
gives more parts, and so more weights. The tokens of a very frequent last word
are dealt over several parts.

Word counts cover all training texts. The most frequent words get classes by
the company they keep; all others, and words never seen, share one class, in
which only their counts tell them apart. As part of a history, every word
counts as itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize
from shoplens.llm.words import mix, split_words, text_slices

FREQUENT = 1 << 17
ANCHORS = 256
GROUPS = 14
# Class 0 is the end of a text, class 1 all words that are not frequent.
CLASSES = GROUPS + 2
# Tokens in a part of the model, rows of its weight table, and tokens of one update.
PART_TOKENS = 1 << 20
SLOTS = 1 << 16
STEP_TOKENS = 1 << 13
MOST_TASKS = 100_000
DEALT = ["part", "n_docs", "n_tokens", "first", "docs", "tokens"]
# Names of history words: ranks of frequent words, this bit and a hash for others, and the start of a text.
OTHER = np.uint32(1 << 31)
START = np.uint32((1 << 32) - 2)
END = 0
ADDED = 0.1


def _count_words(batches):
    """Distinct words of each batch with their counts; a text's end counts as the word END."""
    for batch in batches:
        found = [split_words(data, bounds).hash for _, data, bounds in text_slices(batch.column(0))]
        words, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64), np.empty(0, int))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(words.astype(np.int64), END)), pa.array(np.append(counts, batch.num_rows).astype(np.int64))], ["word", "n"])


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The words above a count that at most ``most`` words reach, and the text end: (hashes ascending, counts)."""
    sizes = sorted(counts.groupBy("n").count().collect(), reverse=True)
    upto = np.cumsum([r["count"] for r in sizes])
    fitting = int(np.searchsorted(upto, most, side="right"))
    least = sizes[fitting - 1]["n"] if fitting else np.iinfo(np.int64).max
    table = counts.filter((F.col("n") >= int(least)) | (F.col("word") == END)).toArrow()
    words, n = table["word"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(words)
    return words[order], n[order]


def _encode(words: np.ndarray, counts: np.ndarray, rank: np.ndarray):
    """Replace a text's words by their ranks among the frequent words; the others become -1 and are listed apart.

    Also gives each text's tokens and the sum of its frequent words' log10 smoothed counts.
    """
    def run(batches):
        end = int(rank[np.searchsorted(words, END)])
        known = np.zeros(len(words) + 1)
        known[rank] = np.log10(counts + ADDED)
        for batch in batches:
            ids, sizes, others, many = [], [], [], []
            for _, data, bounds in text_slices(batch.column(1)):
                found = split_words(data, bounds)
                hashes = found.hash.astype(np.int64)
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                rare = words[place] != hashes
                place = np.where(rare, -1, rank[place])
                ids.append(np.insert(place, found.first[1:], end).astype(np.int32))
                sizes.append(np.diff(found.first) + 1)
                others.append(hashes[rare])
                many.append(np.bincount(found.doc[rare], minlength=len(bounds) - 1))
            flat = np.concatenate(ids) if ids else np.empty(0, dtype=np.int32)
            sizes, many = (np.concatenate(x) if x else np.empty(0, dtype=int) for x in (sizes, many))
            raw, cut = flat.tobytes(), np.cumsum(np.append(0, sizes)) * 4
            count_terms = np.add.reduceat(known[flat], cut[:-1] // 4) if len(flat) else np.empty(0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([raw[a:b] for a, b in zip(cut[:-1], cut[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, many)), pa.int32()), pa.array(np.concatenate(others) if others else np.empty(0, dtype=np.int64))),
                pa.array(sizes.astype(np.int64)), pa.array(count_terms),
            ], ["own", "ids", "others", "n_tokens", "known"])

    return run


def _texts(batch: pa.RecordBatch, column: int, most: int = 1 << 20):
    """Token ids of a batch's texts, joined up to about ``most`` tokens, with -2 before each text twice."""
    gap, parts, size = np.array([-2, -2], dtype=np.int32), [], 0
    for value in batch.column(column):
        own = np.frombuffer(value.as_buffer(), dtype=np.int32)
        parts += [gap, own]
        size += len(own)
        if size >= most:
            yield np.concatenate(parts)
            parts, size = [], 0
    if parts:
        yield np.concatenate(parts)


def _sum_pairs(encoded: DataFrame, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often a word of code left[w] stands next to one of code right[w], over all texts; -1 is no code."""
    width = int(right.max()) + 1

    def run(batches):
        for batch in batches:
            for ids in _texts(batch, 0):
                # The last places of the code tables stand for -1 and -2.
                a, b = left[ids], right[ids]
                codes = np.concatenate([x[k].astype(np.int64) * width + y[k] for x, y in ((a[1:], b[:-1]), (a[:-1], b[1:])) for k in [(x >= 0) & (y >= 0)]])
                codes, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

    table = encoded.select("ids").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return table["code"].to_numpy(), table["n"].to_numpy()


def _cluster(counts: np.ndarray, groups: int) -> np.ndarray:
    """Group rows of a square co-occurrence matrix by the direction of their association with all others."""
    expected = counts.sum(axis=1, keepdims=True) * counts.sum(axis=0, keepdims=True) / max(counts.sum(), 1)
    rows = np.log1p(np.maximum(counts / np.maximum(expected, 1e-9), 0))
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    centres = rows[:1]
    while len(centres) < min(groups, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(20):
        group = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[group == g].sum(axis=0) if (group == g).any() else centres[g] for g in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return group


def word_classes(encoded: DataFrame, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A class for each frequent word, by the groups of very frequent words that it stands next to."""
    anchors = np.argsort(-counts, kind="stable")
    anchors = anchors[words[anchors] != END][:ANCHORS]
    classes = np.ones(len(words) + 2, dtype=np.int64)
    if len(anchors):
        code = np.full(len(words) + 2, -1, dtype=np.int32)
        code[anchors] = np.arange(len(anchors))
        pairs, n = _sum_pairs(encoded, code, code)
        near = np.zeros((len(anchors), len(anchors)))
        near.flat[pairs] = n
        code[anchors] = _cluster(near, GROUPS)
        every = np.arange(len(words) + 2, dtype=np.int32)
        every[-2:] = -1
        pairs, n = _sum_pairs(encoded, every, code)
        width = int(code.max()) + 1
        company = np.zeros((len(words) + 2, width))
        company.flat[pairs] = n
        company /= np.sqrt(np.maximum(company.sum(axis=0), 1))
        classes[:-2] = 2 + company[:-2].argmax(axis=1)
    classes[:-2][words == END] = 0
    return classes


def _planes(*columns: np.ndarray) -> bytes:
    """The bytes of some columns, with bytes of equal weight side by side, which packs them better."""
    return b"".join(x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in columns)


def _from_planes(raw: bytes, rows: int, *kinds: type) -> list[np.ndarray]:
    data, at, out = np.frombuffer(raw, dtype=np.uint8), 0, []
    for kind in kinds:
        to = at + rows * np.dtype(kind).itemsize
        out.append(np.ascontiguousarray(data[at:to].reshape(-1, rows).T).view(kind)[:, 0])
        at = to
    return out


def _deal_tokens(copies: np.ndarray, parts: int):
    """Send every token, with the two words before it, to the part of the model that its last word belongs to.

    ``copies`` tells over how many parts the tokens after each frequent word,
    after the start of a text and after any other word are dealt.
    """
    def run(batches):
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            upto = np.cumsum(pc.binary_length(batch["ids"]).to_numpy()) // 4
            cuts = np.flatnonzero(np.diff(upto // PART_TOKENS)) + 1
            for at, to in zip([0, *cuts], [*cuts, len(upto)]):
                texts = batch.slice(at, to - at)
                ids = np.frombuffer(b"".join(texts["ids"].to_pylist()), dtype=np.int32)
                sizes = np.diff(np.append(upto[at - 1] if at else 0, upto[at:to]))
                first = np.cumsum(sizes) - sizes
                text = np.repeat(np.arange(len(sizes)), sizes)
                name = ids.view(np.uint32).copy()
                name[ids == -1] = (texts["others"].flatten().to_numpy().view(np.uint64) >> np.uint64(33)).astype(np.uint32) | OTHER
                name = np.insert(name, np.repeat(first, 2), START)
                place = np.arange(len(ids)) + 2 * text
                last, before = name[place + 1], (mix(name[place]) & np.uint64(SLOTS - 1)).astype(np.uint16)

                own, trained = texts["id"].to_numpy(), texts["trained"].to_numpy(zero_copy_only=False).astype(np.uint8)
                block = (np.arange(len(ids)) - first[text]) // STEP_TOKENS
                wide = copies[np.where(last < OTHER, last.astype(np.int64), np.where(last == START, -2, -1))]
                copy = mix(own[text].astype(np.uint64) * np.uint64(0x1F123BB5) + block.astype(np.uint64)) % wide
                part = (mix(last.astype(np.uint64) | copy << np.uint64(32)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
                order = np.argsort(part, kind="stable")
                ends = np.flatnonzero(np.diff(part[order])) + 1
                rows = []
                for tokens in np.split(order, ends):
                    docs, many = np.unique(text[tokens], return_counts=True)
                    steps = np.diff(own[docs], prepend=0)
                    rows.append((int(part[tokens[0]]), len(docs), len(tokens), int(own[docs[0]]),
                                 codec.compress(_planes(steps, many.astype(np.int32), trained[docs]), asbytes=True),
                                 codec.compress(_planes(last[tokens], ids[tokens], before[tokens]), asbytes=True)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i > 3 else pa.int64()) for i, c in enumerate(zip(*rows))], DEALT)

    return run


def _class_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    score = weights.take(rows[:, 0], axis=0)
    score += weights.take(rows[:, 1], axis=0)
    score += weights.take(rows[:, 2], axis=0)
    # Numpy reduces short rows slowly; columns and a product with ones are several times as fast.
    score -= np.ascontiguousarray(score.T).max(axis=0)[:, None]
    np.exp(score, out=score)
    score /= score @ np.ones((CLASSES, 1), dtype=score.dtype)
    return score


def _feature_rows(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each history, as 16-bit numbers, which numpy sorts by radix."""
    last, before = last.astype(np.uint64), before.astype(np.uint64)
    keys = [mix(last), mix(last * np.uint64(0x1F123BB5) + mix(before)), mix(before + np.uint64(1 << 40))]
    return np.stack([(k & np.uint64(SLOTS - 1)).astype(np.uint16) for k in keys], axis=1)


def train_classes(rows: np.ndarray, target: np.ndarray, rounds: int, rate: float = 0.3) -> np.ndarray:
    """The class weights after ``rounds`` passes of gradient updates over the tokens."""
    weights = np.zeros((SLOTS, CLASSES), dtype=np.float32)
    power = np.full(SLOTS, 1e-2)
    for at in [*range(0, len(rows), STEP_TOKENS)] * rounds:
        near, hit = rows[at : at + STEP_TOKENS], target[at : at + STEP_TOKENS]
        error = _class_probabilities(weights, near)
        error[np.arange(len(hit)), hit] -= 1
        flat = near.ravel()
        order = np.argsort(flat, kind="stable")
        flat = flat.take(order)
        first = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
        step = np.add.reduceat(error.take(order // 3, axis=0), first)
        touched = flat.take(first).astype(np.int64)
        power[touched] += np.einsum("nc,nc->n", step, step) / CLASSES
        weights[touched] -= step * (rate / np.sqrt(power.take(touched))).astype(np.float32)[:, None]
    return weights


class WordsAfter(NamedTuple):
    """Probabilities of words within their class, given the last word.

    ``pairs`` (last word and word, ascending) have the probability ``seen``;
    any other word of a class has its share of the class times ``left``, which
    belongs to ``groups`` (last word and class, ascending).
    """

    pairs: np.ndarray
    seen: np.ndarray
    groups: np.ndarray
    left: np.ndarray


def _pair(last: np.ndarray, other: np.ndarray) -> np.ndarray:
    return last.astype(np.uint64) << np.uint64(32) | other.astype(np.uint64)


def fit_words(last: np.ndarray, word: np.ndarray, classes: np.ndarray, share: np.ndarray) -> WordsAfter:
    """Fit the weights of word pairs to the tokens of a part under an exponential prior.

    The prior lowers the expected count of every pair with a weight by a
    constant, estimated from how many pairs occur once and twice. A pair that
    would fall below its unweighted probability gets no weight.
    """
    pairs, count = np.unique(_pair(last, word), return_counts=True)
    once, twice = (count == 1).sum(), (count == 2).sum()
    discount = (once + 0.5) / (once + 2 * twice + 1)
    second = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    groups, group = np.unique(_pair(pairs >> np.uint64(32), classes[second]), return_inverse=True)
    seen = (count - discount) / np.bincount(group, weights=count)[group] if len(pairs) else np.empty(0)
    plain = share[second]
    weighted = np.ones(len(pairs), dtype=bool)
    for _ in range(20):
        rest = 1 - np.bincount(group, weights=plain * weighted, minlength=len(groups))
        left = np.where(rest > 1e-9, (1 - np.bincount(group, weights=seen * weighted, minlength=len(groups))) / np.maximum(rest, 1e-9), 1.0)
        better = seen > plain * left[group]
        if (better == weighted).all():
            break
        kept, weighted = weighted, better
    else:
        weighted = kept
    return WordsAfter(pairs[weighted], seen[weighted], groups, left)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(missing, wanted.shape)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], missing)


def word_gain(model: WordsAfter, last: np.ndarray, word: np.ndarray, classes: np.ndarray, share: np.ndarray) -> np.ndarray:
    """log10 of how much likelier each word is within its class after its last word than by its share alone."""
    left = _look_up(model.groups, model.left, _pair(last, classes[word]), 1.0)
    return np.log10(np.maximum(_look_up(model.pairs, model.seen / share[(model.pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)], _pair(last, word), left), 1e-30))


def _fit_part(classes: np.ndarray, share: np.ndarray, inside: np.ndarray, rounds: int):
    """Train a part of the model and score its tokens: per text, the sum of all terms but the words' own counts."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending"), ("tokens", "ascending")])
        codec, texts, parts = pa.Codec("zstd"), [], []
        for _, n_docs, n, _, docs, tokens in zip(*(c.to_pylist() for c in table.select(DEALT).columns)):
            texts.append(_from_planes(codec.decompress(docs, 13 * n_docs, asbytes=True), n_docs, np.int64, np.int32, np.uint8))
            texts[-1][0] = np.cumsum(texts[-1][0])
            parts.append(_from_planes(codec.decompress(tokens, 10 * n, asbytes=True), n, np.uint32, np.int32, np.uint16))
        docs, sizes, trained = (np.concatenate(x) for x in zip(*texts))
        last, word, before = (np.concatenate(x) for x in zip(*parts))
        learn = np.repeat(trained, sizes) > 0

        kind, rows = classes[word], _feature_rows(last, before)
        weights = train_classes(rows[learn], kind[learn], rounds)
        score = -inside[kind]
        for at in range(0, len(rows), STEP_TOKENS):
            hit = kind[at : at + STEP_TOKENS]
            chance = _class_probabilities(weights, rows[at : at + STEP_TOKENS])[np.arange(len(hit)), hit]
            score[at : at + len(hit)] += np.log10(np.maximum(chance, 1e-30))
        frequent = word >= 0
        pairs = fit_words(last[learn & frequent], word[learn & frequent], classes, share)
        score[frequent] += word_gain(pairs, last[frequent], word[frequent], classes, share)
        return pa.table({"id": docs, "model": np.add.reduceat(score, np.cumsum(sizes) - sizes)})

    return run


def score_texts(
    docs: DataFrame, train: F.Column, text: str = "text", key: str = "doc_id", rounds: int = 2, part_tokens: int = PART_TOKENS
) -> DataFrame:
    """Learn from the texts where ``train`` holds and score all.

    Returns ``key``, trained (whether the text was learned from), n_tokens,
    n_known (tokens that training texts hold), train_tokens, base_score (log10
    probability by smoothed word counts alone) and score (by the model). Words
    are lower-cased in A-Z; each text ends with one more token, so a NULL or
    empty text has one. Repeated rows are scored alike, and learned from as
    often as they occur. ``part_tokens`` is the size of a part of the model.
    """
    trained = F.coalesce(train, F.lit(False))
    named = docs.select(F.struct(F.col(key).alias("key"), trained.alias("trained")).alias("own"), F.col(text).alias("text"))
    counts = named.filter("own.trained").select("text").mapInArrow(_count_words, "word long, n long")
    counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words, n = frequent_words(counts, FREQUENT)
    if not len(words) or END not in words:
        words, n = np.array([END]), np.array([0])

    own = named.schema["own"].dataType.simpleString()
    # Numbered by frequency, most words have small numbers, which take less room.
    order = np.argsort(-n, kind="stable")
    encoded = named.mapInArrow(_encode(words, n, np.argsort(order)), f"own {own}, ids binary, others array<long>, n_tokens long, known double")
    encoded = materialize(encoded.withColumn("id", F.monotonically_increasing_id()), "encoded-texts")
    words, n = words[order], n[order]
    classes = word_classes(encoded.filter("own.trained"), words, n)

    # Smoothed size of each class; the class of other words has one more place, for all words never seen.
    size = np.bincount(classes[:-2], weights=n + ADDED, minlength=CLASSES)
    size[1] += tokens - n.sum() + ADDED * (distinct - len(words) + 1)
    size = np.maximum(size, ADDED)
    parts = -(-(encoded.agg(F.sum("n_tokens")).first()[0] or 1) // part_tokens)
    # No word outside the frequent ones occurs more often than the rarest of them.
    after = np.concatenate([n, n[words == END], [n[words != END].min(initial=tokens)]])
    copies = (1 + after // max(part_tokens // 16, 1)).astype(np.uint64)
    dealt = encoded.select("id", "own.trained", "ids", "others").mapInArrow(
        _deal_tokens(copies, parts), "part long, n_docs long, n_tokens long, first long, docs binary, tokens binary"
    )
    # A set number of partitions: merged by size, these small but busy parts would run in a few long tasks.
    model = dealt.repartition(min(-(-parts // 4), MOST_TASKS), "part").groupBy("part").applyInArrow(
        _fit_part(classes, (n + ADDED) / size[classes[:-2]], np.log10(size), rounds), "id long, model double"
    ).groupBy("id").agg(F.sum("model").alias("model"))
    others = encoded.select("id", F.explode("others").alias("word")).repartition("word").groupBy("id", "word").agg(F.count(F.lit(1)).alias("times"))
    others = others.join(counts, "word", "left").groupBy("id").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("other_known"), F.sum("times").alias("other"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("other_count"),
    )
    seen = F.col("known") + F.coalesce("other_count", F.lit(0.0))
    total = float(np.log10(tokens + ADDED * (distinct + 1)))
    return encoded.select("id", "own", "n_tokens", "known").join(model, "id").join(others, "id", "left").select(
        F.col("own.key").alias(key), F.col("own.trained").alias("trained"), "n_tokens",
        (F.col("n_tokens") - F.coalesce(F.col("other") - F.col("other_known"), F.lit(0)) - F.lit(0 if tokens else 1)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), (seen - F.col("n_tokens") * total).alias("base_score"),
        (seen + F.col("model")).alias("score"),
    )
