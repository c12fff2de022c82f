"""An interpolated modified Kneser-Ney n-gram model of a corpus.

Counting: every task reduces its texts to distinct n-grams, packed into one
binary value per range of n-gram hashes. One task per range adds them up and
writes the range as sorted arrays, hashes first, to the shared working folder.
What the next shorter n-grams need (in how many contexts a word stands, and how
often and how variously a context goes on) follows from the distinct n-grams
and is gathered the same way. A frequent word is spread over all ranges, because
n-grams are dealt out by the hash of all their words.

Scoring: workers map the arrays into memory and look the sorted hashes of many
texts up at once, so that only the pages that hold them are read, in order.

Tokens are runs of bytes other than ASCII white space, with A to Z in lower
case, and one end per text. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import json
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.hashing import CHUNK, mix, prefix_sums, substring_hash
from newslens.sources.work import fresh_folder

U64 = np.uint64
START, END = U64(1), U64(2)
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Tokens that a task works on at a time.
BATCH_TOKENS = 1 << 20
#: Bytes of text whose n-grams make up one range of hashes.
RANGE_BYTES = 16 << 20
#: What is known of an n-gram: its occurrences; the different words before it;
#: and as a context: the sum of the counts after it, and how many of these
#: counts are 1, 2 and more.
RAW, BEFORE, AFTER, ONCE, TWICE, OFTEN = range(6)
PACKED = "level int, part int, words binary, stats binary, summary array<long>"
SCHEMA = pa.schema([("level", pa.int32()), ("part", pa.int32()), ("words", pa.binary()), ("stats", pa.binary()),
                    ("summary", pa.list_(pa.int64()))])
#: Bytes at the start of a file that describe its arrays.
HEAD = 1024


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of lower-cased text."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, U64)], 0
    while at < len(data):
        end = at + CHUNK
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            cut = data.find(b" ", end) if cut <= at else cut
            end = cut if cut > 0 else len(data)
        part = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        edge = np.diff((~SPACES[part]).view(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        starts.append(first + at)
        hashes.append(mix(substring_hash(prefix_sums(part), first, last)))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def ngrams(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at every token, as ``order`` rows of word hashes,
    and the number of the text it stands in."""
    coded = [(t or "").encode("utf-8", "surrogatepass").translate(LOWER) for t in texts]
    starts, words = word_hashes(b" ".join(coded))
    text_ends = np.cumsum([len(c) + 1 for c in coded])
    text = np.searchsorted(text_ends, starts, "right")
    # Each text is laid out as order - 1 start marks, its words and one end.
    tokens = np.full(len(words) + order * len(texts), START)
    tokens[np.arange(len(words)) + text * order + order - 1] = words
    upto = np.searchsorted(text, np.arange(len(texts)), "right")
    last = upto + np.arange(1, len(texts) + 1) * order - 1
    tokens[last] = END
    ends = np.flatnonzero(tokens != START)
    return np.stack([tokens[ends - order + 1 + j] for j in range(order)]), np.searchsorted(last, ends)


def gram_hashes(words: np.ndarray) -> np.ndarray:
    """One hash per column of word hashes."""
    out = words[0]
    for row in words[1:]:
        out = mix(out * U64(0x9E3779B97F4A7C15) + row)
    return out


def added_up(words: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, words and summed stats of n-grams."""
    hashes = gram_hashes(words)
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order
    total = np.add.reduceat(stats[:, order], first, axis=1) if len(first) else stats
    return hashes[first], words[:, order[first]], total


def part_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The range of hashes that a hash lies in, of ``2 ** bits``."""
    return (hashes >> U64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def packed(level: int, bits: int, hashes: np.ndarray, words: np.ndarray, stats: np.ndarray) -> pa.Table:
    """One row per range. Within a range n-grams are ordered by their first
    word, which then compresses well."""
    part = part_of(hashes, bits)
    order = np.lexsort((words[0], part))
    cuts = np.searchsorted(part, np.arange((1 << bits) + 1))
    ranges = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    rows = {"level": [level] * len(ranges), "part": [k for k, _ in ranges], "words": [words[:, i].tobytes() for _, i in ranges],
            "stats": [stats[:, i].tobytes() for _, i in ranges], "summary": [None] * len(ranges)}
    return pa.table(rows, SCHEMA)


def portions(texts: Iterator[list[str | None]]) -> Iterator[list[str | None]]:
    """Deal texts out anew, in lists of about ``BATCH_TOKENS`` tokens or one text."""
    held, size = [], 0
    for some in texts:
        for text in some:
            held.append(text)
            size += len(text or "") // 6 + 1
            if size >= BATCH_TOKENS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _file(folder: str, level: int, part: int) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", f"{folder}/{level}-{part:06d}"))


def write_arrays(folder: str, level: int, part: int, arrays: list[np.ndarray]) -> None:
    """Write arrays as one file, whole or not at all. A task that runs again
    replaces the file by an equal one."""
    small = [arrays[0], *(a.astype(np.min_scalar_type(a.max(initial=0))) for a in arrays[1:])]
    store, path = _file(folder, level, part)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}-{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        out.write(json.dumps([[a.dtype.str, len(a)] for a in small]).encode().ljust(HEAD))
        for a in small:
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
    store.move(unfinished, path)


def read_arrays(folder: str, level: int, part: int) -> list[np.ndarray]:
    """The arrays of one file: mapped into memory where the shared folder is a
    mounted one, else read. No arrays if no n-gram fell into this range."""
    store, path = _file(folder, level, part)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return []
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        data = np.frombuffer(store.open_input_file(path).read_buffer(), np.uint8)
    at, out = HEAD, []
    for kind, n in json.loads(data[:HEAD].tobytes()):
        size = n * np.dtype(kind).itemsize
        out.append(data[at : at + size].view(kind))
        at += size + -size % 8
    return out


def _merger(folder: str, order: int, bits: int):
    """Adds up the packed n-grams of one range, writes its arrays and passes
    on what the next shorter n-grams need."""
    def merge(key, rows):
        level, part = (k.as_py() for k in key)
        if part < 0:
            return rows
        sizes = [len(w.as_py()) // 8 // level for w in rows["words"]]
        words, stats = (np.concatenate([np.frombuffer(v.as_py(), U64).reshape(-1, n) for v, n in zip(rows[name], sizes)], axis=1)
                        for name in ("words", "stats"))
        hashes, words, stats = added_up(words, stats)
        write_arrays(folder, level, part, [hashes, *stats])
        counts = stats[RAW if level == order else BEFORE]
        classes = [counts == 1, counts == 2, counts > 2]
        summary = [*(int((counts == k).sum()) for k in range(1, 5)), int(classes[2].sum()), int(counts.sum()),
                   int(stats[RAW].sum()), int((stats[RAW] > 0).sum())]
        out = [pa.table({"level": [level], "part": [-1], "words": [b""], "stats": [b""], "summary": [summary]}, SCHEMA)]
        if level > 1:
            seen = counts > 0
            words, counts, none = words[:, seen], counts[seen], np.zeros(seen.sum(), U64)
            # Nothing stands before the start of a text, so there occurrences count.
            before = np.where((words[1] == START) & (level > 2), stats[RAW, seen], U64(1))
            shorter = np.stack([stats[RAW, seen], before, none, none, none, none])
            context = np.stack([none, none, counts, *(c[seen].astype(U64) for c in classes)])
            out.append(packed(level - 1, bits, *added_up(np.concatenate([words[1:], words[:-1]], axis=1),
                                                         np.concatenate([shorter, context], axis=1))))
        return pa.concat_tables(out)

    return merge


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays of a model are, and the sums over all of them. ``sums``
    has, per length of n-gram, the number of counts that are 1, 2, 3, 4 and
    above 2, the sum of counts, and the occurrences and number of n-grams."""

    folder: str
    order: int
    bits: int
    sums: dict[int, list[int]]

    @property
    def tokens(self) -> int:
        """Number of tokens learned from."""
        return self.sums[1][6]

    @property
    def vocabulary(self) -> int:
        """Number of different tokens learned from."""
        return self.sums[1][7]

    def discounts(self, level: int) -> np.ndarray:
        """What is taken off counts of 0, 1, 2 and more, by Chen and Goodman's
        estimate. Corpora too small for it use 0.5, 1 and 1.5."""
        n1, n2, n3, n4 = self.sums[level][:4]
        if not (n1 and n2 and n3 and n4):
            return np.array([0, 0.5, 1, 1.5])
        y = n1 / (n1 + 2 * n2)
        return np.array([0, *(max(0.0, k - (k + 1) * y * b / a) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])

    def stats(self, level: int, words: np.ndarray, rows: list[int]) -> np.ndarray:
        """These rows of the stats of n-grams; 0 for unknown ones."""
        distinct, back = np.unique(gram_hashes(words), return_inverse=True)
        out = np.zeros((len(rows), len(distinct)))
        cuts = np.searchsorted(part_of(distinct, self.bits), np.arange((1 << self.bits) + 1))
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            arrays = read_arrays(self.folder, level, part) if b > a else []
            if arrays:
                at = np.minimum(np.searchsorted(arrays[0], distinct[a:b]), len(arrays[0]) - 1)
                out[:, a:b] = np.stack([arrays[1 + row][at] for row in rows]) * (arrays[0][at] == distinct[a:b])
        return out[:, back]

    def probabilities(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the last word of every n-gram after the others, and
        the word's occurrences in the corpus."""
        raw, count = self.stats(1, words[-1:], [RAW, BEFORE])
        ones, twos, _, _, more, total = self.sums[1][:6]
        p = np.full(len(raw), 1 / (self.vocabulary + 1))
        context = np.array([total, ones, twos, more], float)[:, None]
        for level in range(1, self.order + 1):
            if level > 1:
                count = self.stats(level, words[-level:], [RAW if level == self.order else BEFORE])[0]
                context = self.stats(level - 1, words[-level:-1], [AFTER, ONCE, TWICE, OFTEN])
            off = self.discounts(level)
            own = np.maximum(count - off[np.minimum(count, 3).astype(int)], 0)
            p = np.where(context[0] > 0, (own + off[1:] @ context[1:] * p) / np.maximum(context[0], 1), p)
        return p, raw


def learn(docs: DataFrame, *, order: int = 2) -> NgramModel:
    """Count the texts (column ``text``, null counts as empty) into a model of
    n-grams up to ``order`` words. Every n-gram of every text is kept."""
    if order < 2:
        raise ValueError("a model needs n-grams of two words or more")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // RANGE_BYTES).bit_length())
    folder = fresh_folder(docs.sparkSession, "ngrams")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in portions(b.column(0).to_pylist() for b in batches):
            words, _ = ngrams(texts, order)
            yield from packed(order, bits, *added_up(words, np.ones((1, words.shape[1]), U64))).to_batches()

    grams = docs.select("text").mapInArrow(count, PACKED)
    for _ in range(order):
        # As many tasks as there are ranges, so that none gathers more as the corpus grows.
        grams = grams.repartition(1 << bits, "level", "part").groupBy("level", "part").applyInArrow(_merger(folder, order, bits), PACKED)
    sums = {level: [0] * 8 for level in range(1, order + 1)}
    found = grams.select("level", F.posexplode("summary")).groupBy("level", "pos").agg(F.sum("col").alias("n"))
    for row in found.collect():
        sums[row.level][row.pos] = row.n
    return NgramModel(folder, order, bits, sums)


def text_score(text: str, model: NgramModel):
    """Column ``struct<n_tokens, n_known, base_score, score>``: the tokens of a
    text with its end, those that the corpus has, and the log10 probability of
    the text by word frequencies alone (with half an occurrence added to every
    word, and one unknown word) and by the model. If nothing was learned, both
    are 0."""
    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        unit = model.tokens + 0.5 * (model.vocabulary + 1)
        for batch in batches:
            out = []
            for texts in portions([list(batch)]):
                words, text = ngrams(texts, model.order)
                p, raw = model.probabilities(words)
                columns = np.ones(len(p)), raw > 0, np.log10((raw + 0.5) / unit), np.log10(p)
                out.append(np.stack([np.bincount(text, c, len(texts)) for c in columns], axis=1))
            found = pd.DataFrame(np.concatenate(out or [np.empty((0, 4))]), columns=["n_tokens", "n_known", "base_score", "score"])
            yield found.astype({"n_tokens": "int64", "n_known": "int64"})

    return score(F.col(text))
