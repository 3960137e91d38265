"""An exact Jaccard self-join on word shingles that skips work by relations between sets.

It follows Wang, Qin, Lin, Zhang and Chang (VLDB 2017) in two ways:

* The list of each shingle is cut into blocks by set size and ordered by the shingle's position in the set.
  The first entry that comes too late to reach the required overlap ends its block.
* Very similar sets form a *family* and are stored as differences from its *pivot*. Only pivots are intersected;
  a member's overlaps follow from its pivot's and from its few differences.

Lists hold families rather than sets, so a flood of near copies is one entry. Inside a family, members are
compared a tile against a tile, and for grouping not at all if both are linked to the pivot.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, struct, when

from reelvotes.graph.communities import connected_components
from reelvotes.llm.corpus import (
    ROW_KEY,
    join_findings,
    row_key,
    materialize_and_free_shuffle,
)
from reelvotes.llm.shingle_sets import distinct_sets, profile_documents, ranked_sets
from reelvotes.operators.joins import lookup_join

EDGE_SCHEMA = "a long, b long"
# What a member weighs in a tile before its differences are counted.
MEMBER_WEIGHT = 64
# How much of a set in a crowd a pivot must hold, for the set to join its family without a link.
LOOSE_PERCENT = 50
# How many unpacked tiles a task keeps, since those of a crowd are in many pairs.
CACHED_TILES = 64


def _meets_threshold(
    overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int
) -> np.ndarray:
    """Whether sets of these sizes are similar enough with this overlap. It works on numbers and columns too."""
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _assign_families(ranked: DataFrame, percent: int, max_crowd: int) -> DataFrame:
    """Each set's ``family``, what it has ``added`` to and ``removed`` from that pivot, and its ``root``.

    A set joins a pivot that it is linked to, which is then its root. Failing that, one in a crowd of more than
    ``max_crowd`` joins a pivot that it merely resembles, and any other is its own. Signatures only suggest pivots,
    preferring sets with few shingles of their own. A poor suggestion costs time, never a link.
    """
    signed = ranked.selectExpr(
        "set_id", "size - size(shared) AS n_private", "explode(signatures) AS signature"
    )
    central = signed.groupBy("signature").agg(
        expr("min(struct(n_private, set_id)).set_id AS family")
    )
    suggested = (
        lookup_join(signed, central, "signature")
        .select("set_id", "family")
        .filter("set_id != family")
        .distinct()
    )
    pivots = ranked.selectExpr(
        "set_id AS family", "size AS pivot_size", "shared AS pivot"
    )
    tried = lookup_join(
        lookup_join(suggested, ranked.drop("signatures"), "set_id"), pivots, "family"
    )
    # The generator keeps the filter below from taking the differences once more for each use.
    differences = "struct(array_except(shared, pivot) AS added, array_except(pivot, shared) AS removed)"
    tried = tried.selectExpr("*", f"inline(array({differences}))")
    overlap = expr("bigint(size(shared) - size(added))")
    linked = _meets_threshold(overlap, col("size"), col("pivot_size"), percent)
    resembles = (col("crowd") > max_crowd) & (
        100 * overlap >= LOOSE_PERCENT * col("size")
    )
    options = tried.withColumn(
        "preference", when(linked, 0).when(resembles, 1)
    ).selectExpr(
        "set_id",
        "size",
        "preference",
        "pivot_size - size(pivot) AS n_private",
        "family",
        "added",
        "removed",
    )
    options = options.dropna().union(
        ranked.selectExpr("set_id", "size", "2", "0", "set_id", "array()", "array()")
    )
    best = options.groupBy("set_id", "size").agg(
        F.min(struct(options.columns[2:])).alias("best")
    )
    root = "if(best.preference = 0, best.family, set_id) AS root"
    return materialize_and_free_shuffle(
        best.selectExpr(
            "set_id", "size", "best.family", root, "best.added", "best.removed"
        )
    )


def scan_posting_list(
    entries: Iterable[tuple[bool, int, int, int]], percent: int
) -> Iterator[tuple[int, int]]:
    """The pairs of families that one shingle's list cannot rule out.

    Entries are (probes, size, remaining, family), where ``remaining`` counts the set's shingles from this one on.
    The indexed entries come before those that probe, by rising size and then by falling ``remaining``.
    """
    blocks: dict[int, list[tuple[int, int]]] = {}
    for probes, size, remaining, family in entries:
        if not probes:
            blocks.setdefault(size, []).append((remaining, family))
            continue
        for block_size, block in blocks.items():
            needed = -(-percent * (size + block_size) // (100 + percent))
            if remaining < needed:
                break
            for other_remaining, other in block:
                if other_remaining < needed:
                    break
                if other != family:
                    yield min(family, other), max(family, other)


def _scan_posting_lists(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    cells = groupby(rows, key=lambda row: row[:3])
    pairs = (
        pair
        for _, cell in cells
        for pair in scan_posting_list((row[3:] for row in cell), percent)
    )
    for some in batched(pairs, 1 << 18):
        yield pa.record_batch(list(map(pa.array, zip(*set(some)))), names=["a", "b"])


def _candidate_families(
    ranked: DataFrame, members: DataFrame, percent: int, list_entries: int
) -> DataFrame:
    """The pairs of families (``a`` < ``b``) that share a shingle early enough in some member of each."""
    prefix = f"slice(shared, 1, size(shared) - ({percent} * size + 99) div 100 + 1)"
    postings = ranked.join(members.select("set_id", "family"), "set_id").selectExpr(
        "family",
        "size",
        "size(shared) AS n_shared",
        f"posexplode({prefix}) AS (position, shingle)",
    )
    entries = postings.groupBy("shingle", "family").agg(
        expr("min(size) AS size"), expr("max(n_shared - position) AS remaining")
    )
    # Of two similar sets the smaller is the indexed one, so it needs at least the overlap of an equal partner.
    entries = materialize_and_free_shuffle(
        entries.withColumn(
            "indexed",
            _meets_threshold(col("remaining"), col("size"), col("size"), percent),
        )
    )
    lists = entries.groupBy("shingle").agg(
        expr("count(*) AS n_entries"), expr("count_if(indexed) AS n_indexed")
    )
    listed = lookup_join(
        entries, lists.filter("n_entries > 1 AND n_indexed > 0"), "shingle"
    ).withColumns(
        {
            "n_rows": ceil(col("n_indexed") / list_entries),
            "n_columns": ceil(col("n_entries") / list_entries),
        }
    )
    # A long list becomes a grid of cells. An entry is indexed along one row and probes along one column.
    row = "pmod(xxhash64(family), n_rows)"
    column = "pmod(xxhash64(family), n_columns)"
    indexing = f"transform(sequence(0, n_columns - 1), c -> struct({row} AS row, c AS col, false AS probes))"
    probing = f"transform(sequence(0, n_rows - 1), r -> struct(r AS row, {column} AS col, true AS probes))"
    cells = listed.selectExpr(
        "shingle",
        f"inline(if(indexed, {indexing}, array()) || {probing})",
        "size",
        "remaining",
        "family",
    )
    cell = ["shingle", "row", "col"]
    ordered = cells.repartition(*cell).sortWithinPartitions(
        *cell, "probes", "size", desc("remaining")
    )
    return materialize_and_free_shuffle(
        ordered.mapInArrow(
            partial(_scan_posting_lists, percent=percent), EDGE_SCHEMA
        ).distinct()
    )


def _intersection_indices(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two sorted sets share lie in each of them."""
    if len(first) > len(second):
        return _intersection_indices(second, first)[::-1]
    places = np.searchsorted(second, first)
    found = np.flatnonzero(second[np.minimum(places, len(second) - 1)] == first)
    return found, places[found]


class _Tile:
    """Some members of a family: the pivot's shingles, and the members' differences as signed entries."""

    def __init__(self, tile: pa.StructScalar) -> None:
        members = tile["members"].values
        self.pivot = np.sort(tile["pivot"].values.to_numpy())
        self.ids, self.roots, self.sizes = np.stack(
            [members.field(name) for name in ("set_id", "root", "size")]
        )
        changes = [members.field("added"), members.field("removed")]
        counts = [lists.value_lengths().to_numpy() for lists in changes]
        entries = np.concatenate([lists.flatten().to_numpy() for lists in changes])
        self.shingles, self._numbers = np.unique(entries, return_inverse=True)
        self._owners = np.concatenate(
            [np.repeat(np.arange(len(members)), count) for count in counts]
        )
        self._signs = np.repeat([1, -1], [count.sum() for count in counts])

    def gains(self, shingles: np.ndarray) -> np.ndarray:
        """How many more of sorted ``shingles`` each member has than the pivot."""
        among = np.zeros(len(self.shingles), bool)
        among[_intersection_indices(self.shingles, shingles)[0]] = True
        return np.bincount(
            self._owners, self._signs * among[self._numbers], len(self.ids)
        )

    def differences(self, places: np.ndarray) -> np.ndarray:
        """Members by the shingles at ``places``: 1 where one was added and -1 where it was removed."""
        matrix = np.zeros((len(self.ids), len(places)))
        columns = np.full(len(self.shingles), -1)
        columns[places] = np.arange(len(places))
        among = np.flatnonzero(columns[self._numbers] >= 0)
        matrix[self._owners[among], columns[self._numbers[among]]] = self._signs[among]
        return matrix

    def overlaps(self, other: "_Tile") -> np.ndarray:
        """The overlap of each member with each of ``other``, derived from the overlap of the two pivots."""
        of_pivot = len(
            np.intersect1d(self.pivot, other.pivot, assume_unique=True)
        ) + other.gains(self.pivot)
        own, others = _intersection_indices(self.shingles, other.shingles)
        together = self.differences(own) @ other.differences(others).T
        return (of_pivot + self.gains(other.pivot)[:, None] + together).astype(np.int64)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[tuple[_Tile, _Tile, np.ndarray]]:
    """The pairs of tiles that have a link, with the overlaps of their linked members and 0 for the others."""
    recent: dict[int, _Tile] = {}

    def unpacked(tile: pa.StructScalar) -> _Tile:
        first_member = tile["members"].values.field("set_id")[0].as_py()
        recent[first_member] = recent.pop(first_member, None) or _Tile(tile)
        if len(recent) > CACHED_TILES:
            del recent[next(iter(recent))]
        return recent[first_member]

    for batch in batches:
        for left, right in zip(
            map(unpacked, batch["left"]), map(unpacked, batch["right"])
        ):
            overlaps = left.overlaps(right)
            overlaps *= _meets_threshold(
                overlaps, left.sizes[:, None], right.sizes, percent
            )
            if overlaps.any():
                yield left, right, overlaps


def _emit_edges(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for left, right, overlaps in _compare_tiles(batches, percent):
        rows, columns = np.nonzero(
            np.triu(overlaps, 1) if left.ids[0] == right.ids[0] else overlaps
        )
        yield pa.record_batch(
            {
                "a": left.ids[rows],
                "b": right.ids[columns],
                "overlap": overlaps[rows, columns],
            }
        )


def _connect_roots(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """For each root, the least root that the links between two tiles lead to: one row where there are many links."""
    for left, right, overlaps in _compare_tiles(batches, percent):
        rows, columns = np.nonzero(overlaps)
        ends = np.stack([rows, len(left.roots) + columns])
        roots = np.concatenate([left.roots, right.roots])
        least = roots.copy()
        while (least[ends[0]] != least[ends[1]]).any():
            np.minimum.at(least, ends.ravel(), least[ends[::-1].ravel()])
        a, b = np.unique(np.stack([roots, least])[:, least < roots], axis=1)
        yield pa.record_batch({"a": a.copy(), "b": b.copy()})


class JaccardJoin:
    """The links between ``documents`` whose sets of shingles have a Jaccard similarity of ``percent`` or more.

    A shingle is a run of ``width`` words, split at ASCII white space and with A-Z in lower case, held as a 64-bit
    hash. A shorter text is one shingle. A text without words, null too, is linked to nothing. Rows are linked by
    their texts alone, whatever their ids. A task compares about ``list_entries`` entries of a list with as many,
    and about ``tile_weight`` differences with as many. Neither these nor ``max_crowd`` change the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        percent: int = 80,
        list_entries: int = 2048,
        tile_weight: int = 16384,
        max_crowd: int = 16,
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 0 and at most 100"
            )
        self._percent = percent
        self._tile_weight = tile_weight
        self._profiles = profile_documents(documents, width, percent)
        self._sets = distinct_sets(self._profiles)
        self._ranked = ranked_sets(documents, self._sets, width, percent)
        self._members = _assign_families(self._ranked, percent, max_crowd)
        self._candidates = _candidate_families(
            self._ranked, self._members, percent, list_entries
        )

    def groups(self) -> DataFrame:
        """Each document's key, ``n_shingles`` and ``component_id``: the least id, nulls aside, that links lead to.

        Members that are linked to their pivot are connected already, so the work is linear in those.
        """
        led = self._led_sets
        components = lookup_join(
            led, led.groupBy("leader").agg(expr("min(doc_id) AS least")), "leader"
        )
        return self._per_document(components.select("set_id", "least")).selectExpr(
            *ROW_KEY,
            "n_shingles",
            "if(n_shingles = 0, doc_id, nvl(least, representative)) AS component_id",
        )

    def surplus(self) -> DataFrame:
        """The keys under which a group has rows beyond its first, and whether that first row is ``among`` them.

        Rows are ordered by id, with null last, and then by the hash of their text.
        """
        led = self._led_sets
        first = "min_by(set_id, struct(doc_id IS NULL, doc_id, text_hash)) AS first_set"
        later = lookup_join(
            led, led.groupBy("leader").agg(expr(first)), "leader"
        ).filter("set_id != first_set")
        rows = self._per_document(later.select("set_id", "first_set"))
        linked = rows.filter("n_shingles > 0 AND (copies > 1 OR first_set IS NOT NULL)")
        among = "first_set IS NULL AND doc_id <=> representative AND text_hash = representative_hash AS among"
        return (
            linked.groupBy(*ROW_KEY, expr(among))
            .count()
            .filter("count > 1 OR NOT among")
            .drop("count")
        )

    def pairs(self) -> DataFrame:
        """Every link between different sets: their representatives ``doc_a`` <= ``doc_b``, and ``jaccard``."""
        return self._every_link.selectExpr(
            "if(doc_a <= doc_b, doc_a, doc_b) AS doc_a",
            "if(doc_a <= doc_b, doc_b, doc_a) AS doc_b",
            "overlap / (size_a + size_b - overlap) AS jaccard",
        )

    def membership(self) -> DataFrame:
        """Each ``doc_id``, the ``representative`` of its set, and ``n_links``: how many rows it is linked to."""
        ends = self._every_link.selectExpr(
            "stack(2, a, copies_b, b, copies_a) AS (set_id, n_partners)"
        )
        partners = ends.groupBy("set_id").agg(expr("sum(n_partners) AS n_partners"))
        return self._per_document(partners).selectExpr(
            "doc_id",
            "if(n_shingles = 0, doc_id, representative) AS representative",
            "if(n_shingles = 0, 0, copies - 1 + nvl(n_partners, 0)) AS n_links",
        )

    def _per_document(self, per_set: DataFrame) -> DataFrame:
        sets = self._sets.selectExpr(
            "set_id",
            "digest",
            "copies",
            "doc_id AS representative",
            "text_hash AS representative_hash",
        )
        documents = self._profiles.withColumnRenamed("size", "n_shingles")
        return lookup_join(
            documents, sets.join(per_set, "set_id", "left"), "digest", how="left"
        )

    @cached_property
    def _led_sets(self) -> DataFrame:
        """Each set that may have a partner, with its first row and a ``leader`` that is equal within a group."""
        connect_roots = partial(_connect_roots, percent=self._percent)
        links = self._tile_pairs(skip_rooted=True).mapInArrow(
            connect_roots, EDGE_SCHEMA
        )
        roots = self._members.select("set_id", "root")
        adopted_pivots = roots.join(
            roots.selectExpr("root AS set_id").distinct(), "set_id"
        )
        leaders = connected_components(links.union(adopted_pivots))
        led = lookup_join(
            roots, leaders.toDF("root", "leader"), "root", how="left"
        ).join(self._sets, "set_id")
        return materialize_and_free_shuffle(
            led.selectExpr("set_id", *ROW_KEY, "nvl(leader, root) AS leader")
        )

    @cached_property
    def _every_link(self) -> DataFrame:
        list_links = partial(_emit_edges, percent=self._percent)
        links = self._tile_pairs(skip_rooted=False).mapInArrow(
            list_links, f"{EDGE_SCHEMA}, overlap long"
        )
        for end in ("a", "b"):
            details = self._sets.select("set_id", "doc_id", "size", "copies")
            links = lookup_join(
                links,
                details.toDF(end, f"doc_{end}", f"size_{end}", f"copies_{end}"),
                end,
            )
        return materialize_and_free_shuffle(links)

    def _tile_pairs(self, skip_rooted: bool) -> DataFrame:
        """The tiles to compare, ``left`` and ``right``: those of candidate families, and those within a family.

        Tiles of members whose root is the pivot are numbered from 0 up, and the others from -1 down.
        """
        partnered = self._members.filter(
            "root != family" if skip_rooted else "set_id != family"
        )
        families = self._candidates.union(
            partnered.select("family", "family").distinct()
        )
        members = lookup_join(
            self._members,
            families.selectExpr("explode(array(a, b)) AS family").distinct(),
            "family",
        )
        weight = f"({MEMBER_WEIGHT} + size(added) + size(removed))"
        sizes = members.groupBy("family").agg(
            expr(
                f"ceil(sum({weight} * int(root = family)) / {self._tile_weight}) AS n_rooted"
            ),
            expr(
                f"ceil(sum({weight} * int(root != family)) / {self._tile_weight}) AS n_loose"
            ),
        )
        part = "if(root = family, pmod(xxhash64(set_id), n_rooted), ~pmod(xxhash64(set_id), n_loose)) AS part"
        parts = lookup_join(self._members, sizes, "family").groupBy(
            "family", expr(part)
        )
        packed = parts.agg(
            expr("collect_list(struct(set_id, root, size, added, removed)) AS members")
        )
        tiles = lookup_join(
            packed,
            self._ranked.selectExpr("set_id AS family", "shared AS pivot"),
            "family",
        )
        tiles = materialize_and_free_shuffle(
            tiles.selectExpr("family", "part", "struct(pivot, members) AS tile")
        )

        # Numbers are paired before tiles are fetched, so that the pairs of a large family spread over tasks.
        numbers = tiles.select("family", "part")
        lefts = lookup_join(families, numbers.toDF("a", "part_a"), "a").filter(
            f"a != b OR part_a < 0 OR NOT {skip_rooted}"
        )
        paired = lookup_join(lefts, numbers.toDF("b", "part_b"), "b").filter(
            "a != b OR part_a <= part_b"
        )
        paired = lookup_join(paired, tiles.toDF("a", "part_a", "left"), "a", "part_a")
        return lookup_join(
            paired, tiles.toDF("b", "part_b", "right"), "b", "part_b"
        ).select("left", "right")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep exactly one row of each group of linked documents: that with the least id, where null comes last.

    Equal ids are told apart by the hash of the text, and then by the whole row as text, so a repeated row stays
    once. Rows without words are linked to nothing and all stay.
    """
    surplus = materialize_and_free_shuffle(
        JaccardJoin(documents, width, percent).surplus()
    )
    repeated = join_findings(
        documents, surplus.filter("among").select(*ROW_KEY), "inner"
    )
    copies = repeated.select(*row_key(), struct("*").alias("row")).groupBy(*ROW_KEY)
    once = copies.agg(expr("min_by(row, string(row)) AS row")).select("row.*")
    return join_findings(documents, surplus.select(*ROW_KEY), "left_anti").union(once)
