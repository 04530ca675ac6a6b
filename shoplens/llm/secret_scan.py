"""Find credentials in texts: known patterns, and strings that look random.

Three patterns catch assignments of passwords and tokens, cloud access keys
and long hexadecimal strings. Any other long unbroken string is put through a
battery of randomness tests for the encoding its characters suggest:

* a chi-squared test of how evenly it uses the encoding's alphabet,
* a runs test of how often it switches between the alphabet's halves,
* the correlation of each character with the next.

A string counts as a secret when the battery finds it random and ordinary text
would hardly ever look so. The second is judged by a model of letter pairs and
of changes between small and capital letters, digits and signs, which bounds the
chance that ordinary text is as likely under randomness. That chance, divided by
the battery's combined probability, is the string's entry in a false-discovery
control over all strings of the document: what looks less random needs more
evidence. As the chance falls quickly with length, long keys pass easily.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import ROW, add_text_columns
from shoplens.llm.words import text_slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]+")
MIN_LENGTH = 20

ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "lower36": string.digits + string.ascii_lowercase,
    "upper36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/",
    "base64url": string.digits + string.ascii_uppercase + string.ascii_lowercase + "-_",
}
# Bits that a letter costs after another (rows a to z, columns a to z), in halves as digits to base 36: the average of
# running text in 25 languages with Latin letters.
LETTER_PAIRS = """
    db99febdac8786gdg6769bklec 6d6h5kkh5ck6kg9bk8cg8kkk9j 6mbi6mm56eadlm5lmaf7bmmmgd 5jgf3gem5hiecc7bnbcf8emmff
    bba9bcbfbeb8a5gej467efhdhd 7iii6bik3fhakj6kk9ed7kjkhk 7kkg4ecd6cfac89kl5bd6jllck 4kec4ijk6ehcge5kkbiabaikhk
    998a9aaeed98b58eja77eajeka 4ejd3jij8jfggb7hja9c7ijjjc 5lkc5lb88dacbe5kmaa78fkmci 6jib4ebg4cf6cb8hljb99flnal
    5bmi3klk7jge9h58mjcc8mlmem 7gb76a6a7cedhb8gmk76adcnbh fca8fa9fdbb975fam57a99clnf 4lhb7ibc8mc9jg59m5eabiimdl
    ffffffffffffffffffff0fffff 5ffb4cdh6geeba8jlb979bgodf 8mbj5llb7h9bde9bje74afcocb 5kcf4il85effgf7jp8ba8ljkcd
    8efa7gckabb8a6e9m676dffiee 4fhg3kkh4lhfkc7jl9ffgfllaj 5ii65iia4iifib8hicdfgihi9h 8fa77fgf7gg5fgdbge55cfgfff
    68ac8cfbag9da98aie56dccidd 4jha5jfe7jcdba4gjdjc9cejce
"""
# Chances that a character of ordinary identifiers, names and paths is followed by one of each sort.
SORTS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
FOLLOWS = ((0.88, 0.04, 0.02, 0.06), (0.45, 0.45, 0.03, 0.07), (0.08, 0.05, 0.7, 0.17), (0.55, 0.18, 0.22, 0.05))
SCAN_FIELDS = "spans array<struct<kind:string,start:long,end:long>>"

_TOKEN = np.zeros(256, dtype=bool)
_TOKEN[list(b"+/_.=-" + string.ascii_letters.encode() + string.digits.encode())] = True


def _text_bits() -> np.ndarray:
    """Bits that each ASCII character costs after another in ordinary text."""
    letters = 2.0 ** (-np.array([[int(c, 36) for c in row] for row in LETTER_PAIRS.split()]) / 2)
    # Names and abbreviations hold any pair now and then.
    letters = 0.9 * letters / letters.sum(axis=1, keepdims=True) + 0.1 / 26
    share = np.full((128, 128), 1e-9)
    for before, chances in zip(SORTS, FOLLOWS):
        for after, chance in zip(SORTS, chances):
            block = np.full((len(before), len(after)), 1 / len(after))
            if before.isalpha() and after.isalpha():
                block = letters
            elif after.isalpha():
                block[:] = letters.mean(axis=0)
            share[np.ix_(list(before.encode()), list(after.encode()))] = chance * block
    return -np.log2(share)


_TEXT_BITS = _text_bits()


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def infer_encoding(token: str) -> str | None:
    """The smallest known alphabet that holds all characters of a string."""
    used = set(token)
    return next((name for name, alphabet in ENCODINGS.items() if used <= set(alphabet)), None)


def randomness(token: str, encoding: str) -> tuple[float, float]:
    """Two probabilities for a string.

    First, that a random string of the encoding looks at least as unlike a
    random one (the battery's three tests combined); second, a bound on the
    chance that ordinary text looks at least as random.
    """
    alphabet = ENCODINGS[encoding]
    size, n = len(alphabet), len(token)
    codes = np.array([alphabet.index(c) for c in token])
    counts = np.bincount(codes, minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    free = size - 1

    def normal(x: float, mean: float, spread: float) -> float:
        # Cube-root transform of a chi-squared-like value with this mean and variance.
        scale = spread / (2 * mean)
        f = mean / scale
        return ((x / mean) ** (1 / 3) - (1 - 2 / (9 * f))) / math.sqrt(2 / (9 * f))

    p_even = _upper_tail(normal(chi, free, 2 * free))

    high = codes >= size / 2
    ups = int(high.sum())
    if 0 < ups < n:
        mean = 2 * ups * (n - ups) / n + 1
        spread = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
        p_runs = 2 * _upper_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(spread))
    else:
        p_runs = 2.0 ** (1 - n)
    centred = codes - codes.mean()
    power = float((centred**2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power if power else 1.0
    p_serial = 2 * _upper_tail(abs(serial + 1 / n) * math.sqrt(n))

    # Fisher's combination of three tests: chi-squared with six degrees of freedom.
    half = -sum(math.log(max(min(p, 1.0), 1e-300)) for p in (p_even, p_runs, p_serial))
    p_random = math.exp(-half) * (1 + half + half * half / 2)

    # Ordinary text exceeds a ratio of x between the two probabilities with a chance of at most 1 / x.
    raw = np.frombuffer(token.encode(), dtype=np.uint8)
    gain = float(_TEXT_BITS[raw[:-1], raw[1:]].sum()) - (n - 1) * math.log2(size)
    p_text = 2.0 ** -max(gain, 0.0)
    return p_random, p_text


def _random_spans(text: str, taken: list[tuple[int, int]], level: float, doubt: float) -> list[tuple[str, int, int]]:
    """Spans of random-looking strings: the false-discovery rate among a text's strings stays below ``level``."""
    found = []
    for m in CANDIDATE.finditer(text):
        if m.end() - m.start() < MIN_LENGTH or any(s < m.end() and m.start() < e for s, e in taken):
            continue
        encoding = infer_encoding(m[0])
        p_random, p_text = randomness(m[0], encoding) if encoding else (0.0, 1.0)
        found.append((min(p_text / p_random, 1.0) if p_random >= doubt else 1.0, m.start(), m.end()))
    found.sort()
    passed = max((i for i, (p, _, _) in enumerate(found, 1) if p <= level * i / len(found)), default=0)
    return [("random", start, end) for _, start, end in found[:passed]]


def find_secrets(text: str, level: float = 0.001, doubt: float = 0.001) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text in code points, by start and then kind.

    The patterns' matches are taken from left to right without overlap; those
    that are too short are dropped. Random-looking strings are added only
    where no pattern matched.
    """
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    spans += _random_spans(text, [(s, e) for _, s, e in spans], level, doubt)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _worth_reading(texts: pa.Array) -> np.ndarray:
    """Texts that can hold a secret: with a ':' or '=', or a string of MIN_LENGTH or more without a break."""
    worth = np.zeros(len(texts), dtype=bool)
    for at, data, bounds in text_slices(texts):
        edge = np.zeros(len(data) + 2, dtype=np.int8)
        edge[1:-1] = _TOKEN[data]
        change = np.diff(edge)
        start, end = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
        # A run across two texts counts for every text it touches; that only reads one more text.
        long = end - start >= MIN_LENGTH
        for where in (start[long], end[long] - 1, np.flatnonzero((data == 58) | (data == 61))):
            worth[at + np.searchsorted(bounds, where, side="right") - 1] = True
    return worth


def scan_texts(texts: pa.Array) -> list[pa.Array]:
    worth = _worth_reading(texts)
    picked = iter(texts.filter(pa.array(worth)).to_pylist())
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    rows = [find_secrets(next(picked) or "") if w else [] for w in worth]
    return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], pa.list_(kind))]


def scan_documents(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """The rows of ``docs`` in the struct ``row``, with the ``spans`` of the secrets in their text.

    A NULL or empty text has no spans; repeated rows get the same spans.
    """
    return add_text_columns(docs, scan_texts, SCAN_FIELDS, text, drop_text)


def mask_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the documents' text by a mask; all documents stay.

    Overlapping spans are masked as one. The column ``length``, if there is
    one, gets the new number of characters where the text changed.
    """

    def masked(texts: pa.Array) -> list[pa.Array]:
        worth = _worth_reading(texts)
        values = []
        for i in np.flatnonzero(worth):
            value = texts[int(i)].as_py() or ""
            pieces, at = [], 0
            for _, start, end in find_secrets(value):
                if start >= at:
                    pieces += [value[at:start], mask]
                at = max(at, end)
            values.append("".join([*pieces, value[at:]]) if pieces else None)
        column = np.full(len(texts), None, dtype=object)
        column[worth] = values
        return [pa.array(column, pa.string())]

    found = add_text_columns(docs, masked, "masked string", text)
    changed = F.col("masked").isNotNull()
    columns = []
    for field in docs.schema.fields:
        own = F.col(f"{ROW}.`{field.name}`")
        if field.name == text:
            own = F.coalesce("masked", own)
        elif field.name == length:
            own = F.when(changed, F.length("masked").cast(field.dataType)).otherwise(own)
        columns.append(own.alias(field.name))
    return found.select(*columns)


def span_count(kind: str) -> F.Column:
    """How many spans of one kind there are."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def span_text(kinds: tuple[str, ...] = KINDS) -> F.Column:
    """The spans of the given kinds as text, kind:start:end joined by commas."""
    chosen = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
