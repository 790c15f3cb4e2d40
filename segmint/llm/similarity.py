"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets share at least ``percent`` of their union. Shingles get
one global order, rare ones first. Two similar sets must then share a shingle in their prefixes,
the first ``n - ceil(percent * n) + 1`` of ``n``; with prefixes longer by ``l - 1`` they must share
``l``. Each document picks its own ``l``: a longer prefix costs more list entries, but a partner
must match it more often, which pays when its prefix holds common shingles. A pair is verified if
it shares as many prefix shingles as the less demanding of the two asks for. No link is lost.

Documents with equal sets count as one node. The documents of each shingle's list are first compared
with one of them only, the hub; usually that joins a group of near copies at once. Pairs within a
list whose members then still lie in different components are all examined, so the components are
exact without expanding large groups into pairs.

Words are lower-cased (A-Z only) runs of anything but white space. With fewer words than a shingle
has, the whole text is one shingle; without words or text the set is empty and links with nothing.
Repeated rows are equal sets. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.llm.components import connected_components
from segmint.llm.storage import discard, stored
from segmint.llm.words import U64, Words, chain, mix, text_slices
from segmint.sources import read_table

# Shingles whose frequency is known when ordering. It steers the work, never the result.
_KNOWN_COMMON = 1 << 18
_COUNTED_AT_ONCE = 1 << 22
_COMMON_FROM = 8
_MOST_MATCHES = 32
# Partners expected behind a shingle that is not known as common.
_RARE_PARTNERS = 0.1
# Prefix shingles are compared in this many parts, one after another, so that only a part of them
# is in shuffle files at a time.
_PREFIX_PARTS = 4
# Document ids (8 bytes each) that may be broadcast; more are joined by shuffle.
_BROADCAST_IDS = 1_000_000


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, lower=True)
    shingles, _, owner = words.ngrams(size)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for d, n in enumerate(words.counts().tolist()):
        if 0 < n < size:
            first = words.first[d]
            out.append(chain([words.hashes[first + k : first + k + 1] for k in range(n)]))
        else:
            out.append(np.unique(shingles[bounds[d] : bounds[d + 1]]))
    return out


def _set_id(shingles: np.ndarray) -> int:
    return int(np.add.reduce(mix(shingles ^ U64(0x5851F42D4C957F2D))).view(np.int64)) if len(shingles) else 0


def _texts(docs: DataFrame, text: str) -> Column:
    return F.col(f"`{text}`").cast("string").alias("text")


def common_shingles(docs: DataFrame, size: int, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of common shingles, sorted, and about how many documents have each.

    A shingle is noticed where it occurs in 8 of the documents that a task counts together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def count() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= _COMMON_FROM
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for batch in text_slices(batches, "text"):
            held += shingle_sets(batch.column("text").to_pylist(), size)
            if sum(map(len, held)) >= _COUNTED_AT_ONCE:
                yield count()
        if held:
            yield count()

    counted = docs.select(_texts(docs, text)).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(_KNOWN_COMMON).toPandas()
    hashes = rows["shingle"].to_numpy(dtype=np.int64).view(U64)
    order = np.argsort(hashes)
    return hashes[order], rows["n"].to_numpy(dtype=np.int64)[order]


def choose_prefix(shingles: np.ndarray, partners: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """Matches that a partner must have, and the prefix, given each shingle's estimated partners.

    A prefix costs one list entry for each shingle. Its partners, added up and divided by the
    matches asked for, bound the pairs to verify, which cost the reading of a set each.
    """
    order = np.lexsort((shingles, partners))
    n = len(shingles)
    overlap = -(-percent * n // 100)
    matches = np.arange(1, min(_MOST_MATCHES, overlap) + 1)
    length = n - overlap + matches
    pairs = np.cumsum(np.maximum(partners[order], _RARE_PARTNERS))[length - 1] / matches
    best = int(np.argmin(length + pairs * n))
    return best + 1, shingles[order[: length[best]]]


def _signatures(docs: DataFrame, size: int, percent: int, doc_id: str, text: str) -> DataFrame:
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = common.value
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            flat = np.concatenate(sets)
            partners = np.zeros(len(flat), dtype=np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
                partners = np.where(known[at] == flat, often[at], 0)
            bounds = np.cumsum([0] + [len(s) for s in sets])
            chosen = [choose_prefix(s, partners[a:b], percent) if len(s) else (0, s) for s, a, b in zip(sets, bounds, bounds[1:], strict=False)]
            ends = np.cumsum([0] + [len(p) for _, p in chosen])
            prefixes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([p for _, p in chosen]).view(np.int64)))
            columns = [batch.column("doc_id"), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array([m for m, _ in chosen], pa.int32()), prefixes]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n", "matches", "prefix"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), _texts(docs, text))
    return stored(rows.mapInArrow(run, "doc_id long, set_id long, n long, matches int, prefix array<long>"), "signatures")


def _full_sets(docs: DataFrame, signatures: DataFrame, pairs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """``set_id`` and all ``shingles`` of the sets in ``pairs``, from one document of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            ends = np.cumsum([0] + [len(s) for s in sets])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()), lists], ["set_id", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = signatures.select("doc_id", "set_id").join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    holders = stored(holders, "set-holders")
    texts = _within(docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), _texts(docs, text)), holders, "doc_id").select("text")
    sets = stored(texts.mapInArrow(run, "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "shingle-sets")
    discard(holders)
    return sets


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two set sizes allow a link at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _within(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose id is listed; a list of proven size is broadcast."""
    return df.join(F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids, column, "left_semi")


def _matching(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs that share as many prefix shingles as the less demanding side asks for."""
    members = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "pair-members")
    prefixes = _within(nodes, members, "set_id")
    left, right = (prefixes.select(F.col("set_id").alias(n), F.col("prefix").alias(f"{n}_prefix"), F.col("matches").alias(f"{n}_matches")) for n in "ab")
    shared = F.size(F.array_intersect("a_prefix", "b_prefix"))
    return pairs.join(left, "a").join(right, "b").where(shared >= F.least("a_matches", "b_matches")).select("a", "b")


def _possible(percent: int) -> Column:
    """Whether a pair can link if this is the first prefix shingle it shares, so that none before
    it is shared. A pair that links passes at its first one, which is enough to list it."""
    most = F.least(F.col("a_n") - F.col("a_pos"), F.col("b_n") - F.col("b_pos"))
    return _alike(F.col("a_n"), F.col("b_n"), percent) & (100 * most >= percent * (F.col("a_n") + F.col("b_n") - most))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _side(name: str, source: str = "") -> list[Column]:
    return [F.col(f"{source}set_id").alias(name), *(F.col(f"{source}{c}").alias(f"{name}_{c}") for c in ("n", "pos", "previous"))]


def _shared_entries(nodes: DataFrame) -> DataFrame:
    """The prefix shingles that several sets have, with their place in the set's order."""
    same = Window.partitionBy("shingle")
    prefixes = nodes.select("set_id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    parts = []
    for part in range(_PREFIX_PARTS):
        entries = prefixes.where(F.pmod("shingle", F.lit(_PREFIX_PARTS)) == part)
        entries = entries.withColumn("other", F.max("set_id").over(same) != F.min("set_id").over(same)).where("other").drop("other")
        parts.append(stored(entries, "prefix-part"))
    own = Window.partitionBy("set_id").orderBy("pos")
    entries = reduce(DataFrame.unionAll, parts)
    entries = entries.withColumn("gap", F.col("pos") + 1 - F.row_number().over(own)).withColumn("previous", F.lag("shingle").over(own))
    entries = stored(entries, "shared-prefixes")
    discard(*parts)
    return entries


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to (its own if there are none)."""
    prefixes = _signatures(docs, size, percent, doc_id, text)
    nodes = stored(prefixes.where("n > 0").dropDuplicates(["set_id"]), "distinct-sets")
    signatures = stored(prefixes.select("doc_id", "set_id", "n"), "set-ids")
    discard(prefixes)
    entries = _shared_entries(nodes)

    # The member with the fewest rarer shingles is the list's hub: of a group of near copies it
    # has the fewest edits, so it links with every member that links at all.
    hubs = entries.groupBy("shingle").agg(F.min(F.struct("gap", "set_id", "n", "pos", "previous")).alias("hub"))
    stars = entries.join(hubs, "shingle").where("hub.set_id <> set_id").select("shingle", *_side("a", "hub."), *_side("b"))
    candidates = stored(stars.where(_possible(percent)).select("a", "b").distinct(), "star-pairs")
    stars = stored(_matching(candidates, nodes), "stars")
    sets = _full_sets(docs, signatures, stars, size, doc_id, text)
    links = stored(_verified(stars, sets, percent), "star-links")
    discard(candidates, sets)

    joined = connected_components(links)
    placed = entries.join(joined, F.col("set_id") == F.col("node"), "left").withColumn("part", F.coalesce("root", "set_id")).drop("node", "root")
    split = placed.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("shingle")
    placed = stored(placed.join(split, "shingle", "left_semi"), "split-lists")
    discard(entries)
    one, two = (placed.select("shingle", F.col("part").alias(f"{name}_part"), *_side(name)) for name in "ab")
    apart = (F.col("a") < F.col("b")) & (F.col("a_part") != F.col("b_part")) & _possible(percent)
    # Near copies share long runs of their orders; a pair is listed at the start of each run.
    apart &= F.coalesce(F.col("a_previous") != F.col("b_previous"), F.lit(True))
    known = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = one.join(two, "shingle").where(apart).select("a", "b").distinct()
    candidates = stored(pairs.join(known, ["a", "b"], "left_anti"), "run-pairs")
    discard(placed, stars)
    pairs = stored(_matching(candidates, nodes), "other-pairs")
    sets = _full_sets(docs, signatures, pairs, size, doc_id, text)
    more = stored(_verified(pairs, sets, percent), "other-links")
    discard(candidates, pairs, sets, nodes)
    if not more.isEmpty():
        joined = connected_components(links.unionAll(more))
    discard(links, more)

    members = signatures.select("doc_id", "set_id", "n").join(joined, F.col("set_id") == F.col("node"), "left")
    members = members.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("root", "set_id")).alias("part"))
    smallest = members.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "part", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, that of the smallest ``doc_id``. Rows are told apart by a number of
    their own, as an id can be missing or repeated."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered = stored(packed, "numbered-documents")
    groups = similar_documents(numbered.select("row", "doc.text"), size, percent, doc_id="row")
    members = groups.join(numbered.select("row", F.col("doc.doc_id").alias("id")), F.col("doc_id") == F.col("row"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    kept = stored(members.groupBy("component_id").agg(first.alias("first")).select("first.row"), "kept-documents")
    return _within(numbered, kept, "row").select("doc.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: 4-word shingles, similarity of 0.85 or more."""
    return similar_documents(read_table(spark, data_dir, "documents"))
