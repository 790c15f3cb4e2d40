"""A trigram language model with interpolated modified Kneser-Ney smoothing.

Words, word pairs and triples are counted by Spark: tasks count what they read with NumPy, the
sorted counts are shuffled in blocks by shard, and each shard is merged and written as sorted arrays
to shared storage. Scoring tasks memory-map these arrays and look entries up by binary search, so a
worker's own memory does not grow with the model. The number of shards follows the corpus size,
which bounds what one task merges. A triple is stored as the number of its first two words' pair
and its last word, so both levels use the same keys.

A text is its lower-cased (A-Z) words and one end token. The probability of a word after the two
before it is discounted by the triple's count and completed by the pair's probability, which rests
on how many different words stand before the pair, and that by how many different words the word
follows. Each level has three discounts, estimated from its counts of counts. Words never seen share
one unknown word's probability.

A null text has the end token only. Repeated rows are counted and scored one by one. An empty
table gives no rows; with nothing to learn from, every word is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.array_files import map_array, pack, pack_counts, save_array, unpack, unpack_counts
from segmint.llm.storage import discard, shared_folder, stored
from segmint.llm.words import U64, Words, mix, text_slices
from segmint.sources import read_table

END = U64(0x0123456789ABCDEF)
_SHARD_BYTES = 32 << 20
_HELD = 1 << 22
_BLOCK = "shard int, n long, keys binary, counts binary"
_BLOCK_NAMES = ["shard", "n", "keys", "counts"]
_CONTEXT_ARRAYS = {"contexts": "<u8", "totals": "<u8", "followers-1": "<u4", "followers-2": "<u4", "followers-3": "<u4"}


@dataclass
class Model:
    """Where the arrays are, and the figures that go with them."""

    folder: str
    shards: int
    first_ids: np.ndarray
    tokens: int
    words: int
    first_pairs: np.ndarray
    pairs: int = 0
    discounts: dict[str, tuple[float, float, float]] = field(default_factory=dict)
    lower_discounts: tuple[float, float, float] = (0.0, 0.0, 0.0)
    lower_left: float = 1.0
    arrays: dict = field(default_factory=dict)

    @property
    def bits(self) -> np.uint64:
        """Bits of a key that hold its last word; the others hold what stands before it."""
        return U64(max(1, self.words.bit_length()))

    def array(self, name: str, shard: int, dtype: str) -> np.ndarray:
        key = f"{name}-{shard}"
        if key not in self.arrays:
            self.arrays[key] = map_array(self.folder, key, dtype)
        return self.arrays[key]

    def look_up(self, names: dict[str, str], keys: np.ndarray, shard: np.ndarray, ignored: np.uint64 = U64(0)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each key: its place in its shard's first array, whether it is there, and the values
        of the other arrays (0 where it is not). Keys may differ in the last ``ignored`` bits."""
        (index, kind), *rest = names.items()
        at, known = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        values = np.zeros((len(rest), len(keys)), dtype=np.int64)
        order = np.lexsort((keys, shard))
        bounds = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(bounds)).tolist():
            rows, stored_keys = order[bounds[s] : bounds[s + 1]], self.array(index, s, kind)
            if len(stored_keys):
                place = np.minimum(np.searchsorted(stored_keys, keys[rows]), len(stored_keys) - 1)
                same = stored_keys[place] >> ignored == keys[rows] >> ignored
                at[rows], known[rows] = place, same
                for k, (name, dtype) in enumerate(rest):
                    values[k, rows[same]] = self.array(name, s, dtype)[place[same]]
        return at, known, values

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, count and number of different words before it, for each word; id -1 if unknown."""
        shard = _word_shard(hashes, self.shards)
        names = {"words": "<u8", "word-counts": "<u8"} | ({"continuations": "<u8"} if self.pairs else {})
        at, known, values = self.look_up(names, hashes, shard)
        return np.where(known, self.first_ids[shard] + at, -1), values[0], values[-1]

    def pair_ids(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Numbers of pairs that the model holds."""
        shard = _context_shard(before, self.shards)
        return self.first_pairs[shard] + self.look_up({"pairs": "<u8"}, _keys(before, ids, self.bits), shard)[0]

    def last_words(self, pairs: np.ndarray) -> np.ndarray:
        """The second word of each pair, given in ascending order."""
        out = np.empty(len(pairs), dtype=np.int64)
        bounds = np.searchsorted(pairs, np.append(self.first_pairs, self.pairs))
        for s in np.flatnonzero(np.diff(bounds)).tolist():
            part = slice(bounds[s], bounds[s + 1])
            out[part] = self.array("pairs", s, "<u8")[pairs[part] - self.first_pairs[s]] & ((U64(1) << self.bits) - U64(1))
        return out


def _word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> U64(32)) * U64(shards) >> U64(32)).astype(np.int64)


def _context_shard(context: np.ndarray, shards: int) -> np.ndarray:
    return _word_shard(mix(context.astype(U64)), shards)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by the end token, and each text's tokens."""
    words = Words(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.counts() + 1


def _before(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What stands before each token: 0 at a text's start, else the id and one (-1 if unknown)."""
    before = np.concatenate(([0], np.where(ids >= 0, ids + 1, -1)[:-1]))
    before[np.cumsum(lengths)[:-1]] = 0
    return before


def _keys(before: np.ndarray, ids: np.ndarray, bits: np.uint64) -> np.ndarray:
    return (before.astype(U64) << bits) | ids.astype(U64)


def _blocks(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """Sorted keys with counts as one packed row for each shard."""
    order = np.argsort(shard, kind="stable")
    keys, counts, shard = keys[order], counts[order], shard[order]
    names, first = np.unique(shard, return_index=True)
    ends = np.append(first[1:], len(keys))
    parts = [(int(s), int(b - a), pack(keys[a:b]), pack_counts(counts[a:b])) for s, a, b in zip(names, first, ends, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in parts], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.binary(), pa.binary()))], _BLOCK_NAMES)


def _counted(texts: DataFrame, keys_of: Callable[[list], np.ndarray], shard_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Blocks of the distinct keys of the texts, with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return _blocks(keys, counts, shard_of(keys))

        for batch in text_slices(batches, "text"):
            held.append(keys_of(batch.column("text").to_pylist()))
            if sum(map(len, held)) >= _HELD:
                yield flush()
        if held:
            yield flush()

    return texts.mapInArrow(run, _BLOCK)


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a shard's blocks, sorted, with their total counts."""
    rows = table.to_pylist()
    keys = np.concatenate([unpack(r["keys"], r["n"]) for r in rows])
    counts = np.concatenate([unpack_counts(r["counts"], r["n"]) for r in rows])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order].astype("<u8"), first)


def _discounts(seen: list[int]) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and from 3, given how many entries have counts 1 to 4."""
    n1, n2, n3, n4 = (max(int(n), 0) for n in seen)
    if not n1 or not n2:
        return 0.5, 0.75, 0.75
    y = n1 / (n1 + 2 * n2)
    three = 3 - 4 * y * n4 / n3 if n3 else 1.5
    return tuple(float(min(max(d, 0.05), most)) for d, most in ((1 - 2 * y * n2 / n1, 1), (2 - 3 * y * n3 / n2, 2), (three, 3)))


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 3).astype(np.int64)


def _seen(shard: int, figures: list[int], rows: int) -> pa.Array:
    """A column with a shard's figures in the first of its rows."""
    return pa.array([[shard, *figures]] + [None] * (rows - 1), pa.list_(pa.int64()))


def _save_grams(folder: str, name: str, shard: int, keys: np.ndarray, counts: np.ndarray, bits: np.uint64) -> list[int]:
    """Store a shard's counts, and the totals of each context with several followers; how many
    counts are 1 to 4."""
    context = keys >> bits
    first = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
    several = np.diff(first, append=len(keys)) > 1
    save_array(folder, f"{name}-counts-{shard}", counts.astype("<u4"))
    save_array(folder, f"{name}-contexts-{shard}", context[first][several].astype("<u8"))
    save_array(folder, f"{name}-totals-{shard}", np.add.reduceat(counts, first)[several].astype("<u8"))
    for level in (1, 2, 3):
        save_array(folder, f"{name}-followers-{level}-{shard}", np.add.reduceat((_levels(counts) == level).astype("<u4"), first)[several].astype("<u4"))
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Count the words, pairs and triples of ``docs`` and store the model in a new shared folder."""
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, folder = max(4, -(-size // _SHARD_BYTES)), shared_folder(spark, "language-model")

    def merge_words(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        shard = table.column("shard")[0].as_py()
        save_array(folder, f"words-{shard}", keys.astype("<u8"))
        save_array(folder, f"word-counts-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": [len(keys)], "total": [int(counts.sum())]})

    counted = _counted(texts, lambda t: _tokens(t)[0], lambda k: _word_shard(k, shards))
    found = {r["shard"]: r for r in counted.groupBy("shard").applyInArrow(merge_words, "shard int, n long, total long").collect()}
    for shard in set(range(shards)) - set(found):
        for name in ("words", "word-counts"):
            save_array(folder, f"{name}-{shard}", np.empty(0, dtype="<u8"))
    sizes = [found[s]["n"] if s in found else 0 for s in range(shards)]
    first_ids = np.cumsum([0, *sizes])
    model = Model(folder, shards, first_ids[:-1], sum(r["total"] for r in found.values()), int(first_ids[-1]), np.zeros(shards, dtype=np.int64))
    bits = model.bits

    def known_tokens(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, lengths = _tokens(texts)
        distinct, which = np.unique(hashes, return_inverse=True)
        ids = model.word_ids(distinct)[0][which]
        return _before(ids, lengths), ids, lengths

    def pair_keys(texts: list) -> np.ndarray:
        before, ids, _ = known_tokens(texts)
        return _keys(before, ids, bits)

    def merge_pairs(table: pa.Table) -> pa.Table:
        keys, _ = _merged(table)
        shard = table.column("shard")[0].as_py()
        save_array(folder, f"pairs-{shard}", keys.astype("<u8"))
        words, befores = np.unique(keys & ((U64(1) << bits) - U64(1)), return_counts=True)
        owner = np.searchsorted(first_ids, words.astype(np.int64), "right") - 1
        blocks = pa.Table.from_batches([_blocks(words, befores, owner)])
        return blocks.append_column("seen", _seen(shard, [len(keys)], len(blocks)))

    counted = _counted(texts, pair_keys, lambda k: _context_shard(k >> bits, shards))
    merged = stored(counted.groupBy("shard").applyInArrow(merge_pairs, f"{_BLOCK}, seen array<long>"), "pair-continuations")
    found_pairs = dict(r["seen"] for r in merged.where("seen is not null").select("seen").collect())
    ends = np.cumsum([0, *(found_pairs.get(s, 0) for s in range(shards))])
    model.first_pairs, model.pairs = ends[:-1], int(ends[-1])
    if model.pairs.bit_length() + int(bits) > 64:
        raise OverflowError(f"{model.pairs} word pairs and {model.words} words do not fit one 64-bit key")

    def merge_continuations(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        shard = table.column("shard")[0].as_py()
        dense = np.zeros(sizes[shard], dtype="<u8")
        dense[keys.astype(np.int64) - first_ids[shard]] = counts
        save_array(folder, f"continuations-{shard}", dense)
        levels = np.bincount(_levels(dense), minlength=4).tolist()
        return pa.table({"shard": pa.array([shard], pa.int32()), "total": [int(dense.sum())], "seen": [[int((dense == k).sum()) for k in (1, 2, 3, 4)]], "levels": [levels]})

    lower = merged.select(*_BLOCK_NAMES).groupBy("shard").applyInArrow(merge_continuations, "shard int, total long, seen array<long>, levels array<long>").collect()
    discard(merged)
    for shard in set(range(shards)) - {r["shard"] for r in lower}:
        save_array(folder, f"continuations-{shard}", np.zeros(sizes[shard], dtype="<u8"))

    def triple_keys(texts: list) -> np.ndarray:
        before, ids, lengths = known_tokens(texts)
        return _keys(_before(model.pair_ids(before, ids), lengths), ids, bits)

    def merge_triples(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        shard = table.column("shard")[0].as_py()
        save_array(folder, f"triples-{shard}", keys.astype("<u8"))
        seen = _save_grams(folder, "triples", shard, keys, counts, bits)
        pairs, which = np.unique((keys >> bits).astype(np.int64), return_inverse=True)
        middle = np.zeros(len(pairs), dtype=np.int64)
        middle[pairs > 0] = model.last_words(pairs[pairs > 0] - 1) + 1
        ends, befores = np.unique(_keys(middle[which], keys & ((U64(1) << bits) - U64(1)), bits), return_counts=True)
        blocks = pa.Table.from_batches([_blocks(ends, befores, _context_shard(ends >> bits, shards))])
        return blocks.append_column("seen", _seen(shard, seen, len(blocks)))

    def merge_pair_counts(table: pa.Table) -> pa.Table:
        # Every pair ends a triple, so these are the stored pairs in their order.
        keys, counts = _merged(table)
        shard = table.column("shard")[0].as_py()
        return pa.table({"seen": _seen(shard, _save_grams(folder, "pairs", shard, keys, counts, bits), 1)})

    counted = _counted(texts, triple_keys, lambda k: _context_shard(k >> bits, shards))
    merged = stored(counted.groupBy("shard").applyInArrow(merge_triples, f"{_BLOCK}, seen array<long>"), "triple-continuations")
    seen = {
        "triples": [r["seen"] for r in merged.where("seen is not null").select("seen").collect()],
        "pairs": [r["seen"] for r in merged.select(*_BLOCK_NAMES).groupBy("shard").applyInArrow(merge_pair_counts, "seen array<long>").collect()],
    }
    discard(merged)
    for name, rows in seen.items():
        for shard in set(range(shards)) - {r[0] for r in rows}:
            for array, dtype in {name: "<u8", f"{name}-counts": "<u4", **{f"{name}-{k}": v for k, v in _CONTEXT_ARRAYS.items()}}.items():
                save_array(folder, f"{array}-{shard}", np.empty(0, dtype=dtype))
        model.discounts[name] = _discounts([sum(r[k] for r in rows) for k in (1, 2, 3, 4)])
    if lower:
        model.lower_discounts = _discounts([sum(r["seen"][k] for r in lower) for k in range(4)])
        model.lower_left = sum(d * sum(r["levels"][k + 1] for r in lower) for k, d in enumerate(model.lower_discounts)) / model.pairs
    return model


def word_probability(model: Model, befores: np.ndarray) -> np.ndarray:
    """Probability of words without context, from how many different words stand before them."""
    discounts = np.array([0.0, *model.lower_discounts])
    own = np.maximum(befores - discounts[_levels(befores)], 0) / max(model.pairs, 1)
    return own + model.lower_left / (model.words + 1)


def _smoothed(model: Model, name: str, before: np.ndarray, ids: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of words after what stands before them, completed by ``lower``, and the number
    of both together (-1 if unknown)."""
    context = np.maximum(before, 0).astype(U64)
    shard = _context_shard(context, model.shards)
    names = {name: "<u8", f"{name}-counts": "<u4"}
    at, known, (count,) = model.look_up(names, _keys(context, np.maximum(ids, 0), model.bits), shard)
    known &= (ids >= 0) & (before >= 0)
    count = np.where(known, count, 0)
    _, heard, (total, *followers) = model.look_up({f"{name}-{k}": v for k, v in _CONTEXT_ARRAYS.items()}, context, shard)
    # A context with one follower has that one's count.
    rest = np.flatnonzero(~heard)
    _, heard[rest], (total[rest],) = model.look_up(names, context[rest] << model.bits, shard[rest], ignored=model.bits)
    for level, n in enumerate(followers, 1):
        n[rest] = _levels(total[rest]) == level
    discounts = model.discounts[name]
    left = sum(d * f for d, f in zip(discounts, followers, strict=True))
    total = np.maximum(total, 1)
    own = np.maximum(count - np.array([0.0, *discounts])[_levels(count)], 0) / total
    return np.where(heard & (before >= 0), own + left / total * lower, lower), np.where(known, model.first_pairs[shard] + at, -1)


def pair_probability(model: Model, before: np.ndarray, ids: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of words after the word before (id and one, 0 at the start, -1 unknown)."""
    return _smoothed(model, "pairs", before, ids, lower)[0]


def triple_probability(model: Model, before: np.ndarray, ids: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of words after the pair before (number and one, 0 at the start, -1 unknown)."""
    return _smoothed(model, "triples", before, ids, lower)[0]


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens, known tokens, and the log10 probability of the text under add-one
    word frequencies (``base_score``) and under the model (``score``)."""
    m = replace(model, arrays={})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, lengths = _tokens(batch.column("text").to_pylist())
            distinct, which = np.unique(hashes, return_inverse=True)
            ids, counts, befores = m.word_ids(distinct)
            first = np.cumsum(lengths) - lengths
            base = np.log10((counts + 1) / (m.tokens + m.words + 1))[which]
            ids = ids[which]
            lower = word_probability(m, befores if m.pairs else np.zeros_like(counts))[which]
            after_word, pairs = _smoothed(m, "pairs", _before(ids, lengths), ids, lower)
            own = np.log10(triple_probability(m, _before(pairs, lengths), ids, after_word))
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(np.add.reduceat((counts > 0)[which].astype(np.int64), first))]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(np.add.reduceat(x, first)) for x in (base, own))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from the training rows: one in seven, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model that has learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs.where(~held_out()))
    scored = score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
