"""Exact Jaccard similarity self-join over word shingles, using signature trees.

A single tree over the whole corpus would have every bit set in all but its lowest nodes. Spark
therefore groups candidate sets into blocks first, and each task builds trees over those:

1. Identical sets are deduplicated, so copies add no further cost.
2. Sets that share a size class and a rare prefix shingle are assigned to the *block* of the first
   set with that shingle. Similar sets always share a block, and each set belongs to few blocks
   regardless of how many shingles it shares.
3. An oversized block is split into chunks, and a pair of chunks forms a *tile*. Any other block is
   a single tile.
4. Within each tile, a tree of small precomputed bitmaps finds the candidate sets. Only their texts
   are fetched, for a second tree with more selective bitmaps and exact verification of the pairs
   that pass it.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
counts as one shingle. Null and blank texts have no shingles and are never linked. Shingles are
compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    first,
    max_by,
    min_by,
    posexplode,
    xxhash64,
)

from wordtide.llm.batches import (
    compute_histogram,
    map_batches,
    downcast_unsigned,
    with_computed_columns,
)
from wordtide.llm.documents import join_by_key, row_key, whole_text
from wordtide.llm.jaccard_tasks import PROFILE_SCHEMA, Matcher
from wordtide.operators.graphs import connected_components
from wordtide.operators.skew import lookup_join
from wordtide.sources.scratch import materialize

_BLOCKING_KEYS = ["owner", "size_class"]
# Per-set overhead, in shingles, when sizing chunks. It bounds the pair count for small sets.
_SET_OVERHEAD = 256


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The constructor scans the texts twice and materializes a profile of each. Two settings affect
    only performance: ``chunk_shingles`` bounds per-task memory, and ``frequency_cells`` sizes the
    broadcast table of hashed counts used to distinguish rare shingles from frequent ones.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        chunk_shingles: int = 2**20,
        frequency_cells: int = 2**22,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )
        self._docs = docs
        self._chunk_shingles = chunk_shingles
        self._matcher = partial(
            Matcher, shingle_words, Fraction(threshold).limit_denominator()
        )
        self._profiles = materialize(self._profile(frequency_cells))
        by_digest = self._profiles.filter("n_shingles > 0").groupBy("digest")
        signature_aggs = [first(name).alias(name) for name in ("n_shingles", "bitmap")]
        self._sets = materialize(
            by_digest.agg(
                F.min("key").alias("key"), count("*").alias("n_docs"), *signature_aggs
            )
        )

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, component_size)`` for each document.

        ``component_id`` is the smallest id in the document's connected component, nulls last.
        Repeated rows count as duplicates. Sets that are already connected are not compared, so the
        cost of a large near-duplicate cluster grows with its size rather than its number of pairs.
        """
        return self._grouped().selectExpr(
            "key.doc_id", "n_shingles", "first.doc_id AS component_id", "component_size"
        )

    def without_near_duplicates(self) -> DataFrame:
        """Keep the first document of each component. Documents with no words are all kept."""
        clustered = self._grouped().filter("component_size > 1")
        decisions = materialize(
            clustered.groupBy("key", expr("key = first AS stays")).count()
        )
        excluded_keys = decisions.filter("NOT stays OR count > 1").select("key")
        unique_docs = join_by_key(self._docs, excluded_keys, "left_anti")
        repeated_keys = decisions.filter("stays AND count > 1").select("key")
        if repeated_keys.isEmpty():
            return unique_docs
        repeated_docs = join_by_key(self._docs, repeated_keys, "left_semi")
        return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))

    def classes(self) -> DataFrame:
        """Return ``(doc_id, class_id)``, where ``class_id`` is the smallest id with an identical set."""
        class_keys = self._sets.selectExpr("digest", "key AS first")
        joined = lookup_join(
            self._profiles, class_keys, ["digest"], spread_by="key", how="left"
        )
        return joined.selectExpr(
            "key.doc_id", "coalesce(first, key).doc_id AS class_id"
        )

    def class_links(self) -> DataFrame:
        """Return one ``(class_id, other_class_id)`` row per pair of linked classes."""
        links = self._all_links
        for side, other_side in ("ab", "ba"):
            class_keys = self._sets.selectExpr(
                f"digest AS {side}", f"key AS key_{side}"
            )
            links = lookup_join(links, class_keys, [side], spread_by=other_side)
        return links.selectExpr(
            "least(key_a, key_b).doc_id AS class_id",
            "greatest(key_a, key_b).doc_id AS other_class_id",
        )

    def link_counts(self) -> DataFrame:
        """Return ``(doc_id, class_id, n_links)`` per document, counting the other rows it links to.

        Identical sets and repeated rows count as links. They are counted from class sizes, without
        generating their pairs.
        """
        symmetric_links = self._all_links.union(self._all_links.select("b", "a"))
        class_sizes = self._sets.selectExpr("digest AS b", "n_docs")
        neighbours = lookup_join(symmetric_links, class_sizes, ["b"], spread_by="a")
        external_counts = (
            neighbours.groupBy("a").agg(F.sum("n_docs")).toDF("digest", "n_outside")
        )
        per_class = self._sets.join(external_counts, "digest", "left").selectExpr(
            "digest", "key AS first", "n_docs - 1 + coalesce(n_outside, 0) AS n_links"
        )
        counts = materialize(per_class.filter("n_links > 0"))
        joined = lookup_join(
            self._profiles, counts, ["digest"], spread_by="key", how="left"
        )
        return joined.selectExpr(
            "key.doc_id",
            "coalesce(first, key).doc_id AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        """All distinct ``(a, b)`` links between digests, materialized."""
        members = self._with_chunk_counts(self._members())
        tiles = _assign_tiles(
            members, "array(pmod(tag, n_chunks))", "sequence(0, n_chunks - 1)"
        )
        return materialize(self._links(tiles, every_link=True).distinct())

    def _profile(self, n_cells: int) -> DataFrame:
        matcher = self._matcher(every_link=False)
        texts = self._docs.select(row_key().alias("key"), whole_text().alias("text"))
        counts = compute_histogram(
            texts.select("text"), partial(matcher.cells, n_cells=n_cells), n_cells
        )
        frequencies = self._docs.sparkSession.sparkContext.broadcast(
            downcast_unsigned(counts)
        )
        return with_computed_columns(
            texts,
            ["text"],
            lambda: partial(matcher.profile, frequencies=frequencies.value),
            PROFILE_SCHEMA,
            drop=["text"],
        )

    def _members(self) -> DataFrame:
        """Return the members of every block that has at least two sets.

        ``n_rarer`` counts the set's shingles that precede the first one assigning it to the block.
        """
        postings = self._profiles.select(
            _set_tag(), explode("classes").alias("size_class"), "prefix"
        ).select("tag", "size_class", posexplode("prefix").alias("n_rarer", "shingle"))
        tag_bounds = F.min("tag").alias("owner"), F.max("tag").alias("last")
        shared_shingles = (
            postings.groupBy("shingle", "size_class")
            .agg(*tag_bounds)
            .filter("owner <> last")
        )
        owners = materialize(shared_shingles.drop("last"))
        assigned = lookup_join(
            postings, owners, ["shingle", "size_class"], spread_by="tag"
        )
        members = assigned.groupBy(*_BLOCKING_KEYS, "tag").agg(
            F.min("n_rarer").alias("n_rarer")
        )
        return materialize(members)

    def _with_chunk_counts(self, members: DataFrame) -> DataFrame:
        """Add ``n_chunks`` (1 if the block fits in one tile) and, for oversized blocks, ``centre``."""
        # Edits introduce rare shingles, so the set with the fewest is likely the original.
        centre = min_by("tag", "n_rarer").alias("centre")
        n_chunks = self._n_chunks("count(*)").alias("n_chunks")
        block_sizes = members.groupBy(*_BLOCKING_KEYS).agg(n_chunks, centre)
        oversized_blocks = materialize(block_sizes.filter("n_chunks > 2"))
        joined = lookup_join(
            members, oversized_blocks, _BLOCKING_KEYS, spread_by="tag", how="left"
        )
        return joined.fillna({"n_chunks": 1})

    def _n_chunks(self, n_sets_expr: str) -> Column:
        set_cost = f"pow(2, size_class) + {_SET_OVERHEAD}"
        return expr(
            f"ceil({n_sets_expr} / greatest(1, {self._chunk_shingles} / ({set_cost})))"
        )

    def _connected(self) -> DataFrame:
        """Return ``(node, component)`` for the digest of every linked set.

        The first pass connects large near-duplicate clusters using tiles of adjacent chunks, each
        of which also includes the block's centre, the likely original. After that, only sets outside
        an oversized block's largest component still need to be compared with all the others.
        """
        members = self._with_chunk_counts(self._members())
        adjacent_tiles = _assign_tiles(
            members,
            "if(tag = centre, sequence(0, n_chunks - 1, 2), array(pmod(tag, n_chunks)))",
            "sequence(greatest(chunk - 1, 0), least(chunk + 1, n_chunks - 1))",
        )
        components = connected_components(self._links(adjacent_tiles))
        chunked_members = members.filter("n_chunks > 1").select(*_BLOCKING_KEYS, "tag")
        if chunked_members.isEmpty():
            return components
        known_links = components.filter("node <> component").selectExpr(
            "component AS a", "node AS b"
        )
        extra_links = self._links(self._outsider_tiles(chunked_members, components))
        return connected_components(known_links.union(extra_links))

    def _outsider_tiles(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a block, except pairs within its largest component."""
        labels = components.select(xxhash64("node").alias("tag"), "component")
        labelled = materialize(members.join(labels, "tag", "left"))
        component_sizes = labelled.groupBy(*_BLOCKING_KEYS, "component").agg(
            count("*").alias("n_sets"), count("component").alias("n_connected")
        )
        chunk_plans = component_sizes.groupBy(*_BLOCKING_KEYS).agg(
            max_by("component", "n_connected").alias("core"),
            self._n_chunks("max(n_connected)").alias("n_inside"),
            self._n_chunks("(sum(n_sets) - max(n_connected))").alias("n_outside"),
        )
        pending_plans = materialize(chunk_plans.filter("n_outside > 0"))
        pending_members = lookup_join(
            labelled, pending_plans, _BLOCKING_KEYS, spread_by="tag"
        )
        return _assign_tiles(
            pending_members.selectExpr("*", "n_outside + n_inside AS n_chunks"),
            "array(if(component = core, n_outside + pmod(tag, n_inside), pmod(tag, n_outside)))",
            "sequence(0, if(component = core, n_outside, n_chunks) - 1)",
            in_core="component = core",
        )

    def _links(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        """Find ``(a, b)`` links between the digests of similar sets within each tile."""
        matcher = self._matcher(every_link=every_link)
        tile_sets = tiles.join(self._sets.select("*", _set_tag()), "tag")
        signatures = tile_sets.select(
            "tile", "n_shingles", "digest", "bitmap", "in_core"
        )
        by_size = signatures.repartition("tile").sortWithinPartitions(
            "tile", "n_shingles"
        )
        candidates = map_batches(by_size, matcher.screen, "tile long, digest binary")
        candidate_keys = materialize(
            candidates.join(self._sets.select("digest", "key"), "digest")
        )
        candidate_docs = join_by_key(
            self._docs.select("doc_id", "text"), candidate_keys
        )
        candidate_texts = candidate_docs.select(
            "tile", "digest", whole_text().alias("text")
        )
        by_tile = candidate_texts.dropDuplicates(["tile", "digest"]).repartition("tile")
        return map_batches(
            by_tile.sortWithinPartitions("tile"), matcher.link, "a binary, b binary"
        )

    def _grouped(self) -> DataFrame:
        """Return each document's ``key`` with its component's ``first`` key and size."""
        components = self._connected().withColumnRenamed("node", "digest")
        sets = self._sets.select("digest", "key", "n_docs").join(
            components, "digest", "left"
        )
        clustered = sets.filter("component IS NOT NULL OR n_docs > 1")
        labelled = materialize(
            clustered.withColumn("component", coalesce("component", "digest"))
        )
        component_aggs = F.min("key").alias("first"), F.sum("n_docs").alias(
            "component_size"
        )
        component_stats = materialize(
            labelled.groupBy("component").agg(*component_aggs)
        )
        by_digest = lookup_join(
            labelled, component_stats, ["component"], spread_by="digest"
        )
        component_lookup = materialize(
            by_digest.select("digest", "first", "component_size")
        )
        joined = lookup_join(
            self._profiles, component_lookup, ["digest"], spread_by="key", how="left"
        )
        return joined.selectExpr(
            "key",
            "n_shingles",
            "coalesce(first, key) AS first",
            "coalesce(component_size, 1) AS component_size",
        )


def _set_tag() -> Column:
    """Hash a set's digest into a compact 64-bit id for candidate generation."""
    return xxhash64("digest").alias("tag")


def _assign_tiles(
    members: DataFrame, chunks_expr: str, partners_expr: str, in_core: str = "false"
) -> DataFrame:
    """Return ``(tile, tag, in_core)``, assigning each member to one tile per (chunk, partner) pair.

    Every tile containing a chunk covers the pairs within that chunk, so a chunk is paired with
    itself only if it is the block's only chunk.
    """
    chunk_pairs = members.selectExpr(
        "*", f"explode({chunks_expr}) AS chunk"
    ).selectExpr("*", f"explode({partners_expr}) AS partner")
    return chunk_pairs.filter("partner <> chunk OR n_chunks = 1").selectExpr(
        "xxhash64(owner, size_class, least(chunk, partner), greatest(chunk, partner)) AS tile",
        "tag",
        f"({in_core}) IS TRUE AS in_core",
    )
