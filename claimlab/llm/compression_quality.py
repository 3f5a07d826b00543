"""Quality rules from word counts and zstandard compression bands.

Ordinary prose compresses into a narrow band that depends on its length.
Boilerplate that repeats itself compresses far better, and encoded or random
bytes hardly at all. A text is kept if its whole-text ratio (compressed bytes
/ bytes) lies in the band for its length and at most a given share of its
bytes stands in fixed-size chunks outside the band for theirs. The last chunk
may be shorter, so every byte of every text is judged.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlab.llm.runtime import prepare

#: (smallest size in bytes, lowest ratio, highest ratio): the band for texts from that size on.
#: Short texts carry a fixed header and have little to repeat, so their bands are wide.
BANDS = (
    (0, 0.00, 99.0),
    (128, 0.45, 4.00),
    (256, 0.46, 0.95),
    (512, 0.46, 0.85),
    (1024, 0.44, 0.75),
    (2048, 0.43, 0.72),
    (4096, 0.41, 0.70),
    (8192, 0.40, 0.70),
    (16384, 0.38, 0.70),
    (32768, 0.36, 0.70),
    (65536, 0.33, 0.70),
    (262144, 0.25, 0.70),
)
CHUNK_BYTES = 4096
MAX_BAD_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"

VERDICT = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
           " n_repeat_words: bigint, ratio: double, bad_share: double, base_failed: boolean, kept: boolean>")
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_share",
           "base_failed", "kept")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words stand in a ``window``-word run that occurs twice or more in the text."""
    if len(words) <= window:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    runs = ids[:len(ids) - window + 1]
    for j in range(1, window):
        runs = runs * len(codes) + ids[j:len(ids) - window + 1 + j]
        if len(codes) > 1 << 20:  # keeps the next product inside 64 bits
            runs = np.unique(runs, return_inverse=True)[1]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = np.zeros(len(words) + 1, np.int64)
    hit = np.zeros(len(runs), bool)
    hit[order[1:][same]] = True
    hit[order[:-1][same]] = True
    np.add.at(repeated, np.flatnonzero(hit), 1)
    np.add.at(repeated, np.flatnonzero(hit) + window, -1)
    return int(np.count_nonzero(np.cumsum(repeated[:-1])))


def duplicate_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def in_band(ratio: float, size: int, bands=BANDS) -> bool:
    """Whether a compression ratio is ordinary for ``size`` bytes."""
    _, low, high = bands[bisect_right(bands, size, key=lambda b: b[0]) - 1]
    return low <= ratio <= high


def _judge(text: str | None, packer, bands, chunk: int, max_bad: float, min_words: int, max_repeat: float) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split on ASCII white space only
    n, size = len(words), len(data)
    repeat = repeated_words(words)
    failed = n < min_words or repeat > max_repeat * n
    ratio = len(packer.compress(data)) / size if size else 0.0
    view = memoryview(data)
    parts = [view[i:i + chunk] for i in range(0, size, chunk)] if size > chunk else []
    odd = sum(len(p) for p in parts if not in_band(len(packer.compress(p)) / len(p), len(p), bands))
    inside = in_band(ratio, size, bands)
    share = odd / size if parts else float(not inside)
    kept = not failed and inside and share <= max_bad
    return (n, len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)), duplicate_lines(text),
            repeat, ratio, share, failed, kept)


def quality_verdict(text: Column, bands=BANDS, chunk_bytes: int = CHUNK_BYTES, max_bad_share: float = MAX_BAD_SHARE,
                    min_words: int = 50, max_repeat: float = 0.5, level: int = 3) -> Column:
    """Struct column with word statistics, compression figures and the verdict ``kept``.

    A null text counts as empty. An empty text has ratio 0 and, with fewer
    than ``min_words`` words, fails.
    """

    @F.arrow_udf(VERDICT)
    def verdict(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=level)
        rows = [_judge(t.as_py(), packer, bands, chunk_bytes, max_bad_share, min_words, max_repeat) for t in texts]
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _FIELDS)

    return verdict(text)


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """One row per document: ``key`` and the fields of :func:`quality_verdict`.

    Other columns are ignored, whatever their names; repeated rows give
    repeated results; an empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    return docs.select(F.col(key), quality_verdict(F.col(text), **rules).alias("_q")).select(key, "_q.*")


def keep_good_text(docs: DataFrame, text: str = "text", **rules) -> DataFrame:
    """The documents whose text passes, with all their columns."""
    prepare(docs.sparkSession)
    return docs.where(quality_verdict(F.col(text), **rules)["kept"])
