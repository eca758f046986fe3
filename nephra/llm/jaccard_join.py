"""Exact near-duplicate document clustering using a token-group matrix, based on Li, Yu and Koudas (VLDB 2021).

1. Deduplicate identical shingle sets, and prune sets with too many singleton shingles to reach the threshold.
2. Partition the remaining sets into groups of similar sets, stored in blocks of bounded size.
3. Build the matrix, which maps each shingle (called a token here) to the groups whose union contains it.
4. Use each set as a query for sets of equal or greater size. A group is a candidate if the query's overlap with its
   union could reach the threshold. Prefix-filter on the query's rarest tokens in the matrix, then count the overlap.
5. Compare each query only with the members of its candidate groups, and merge matches into connected components.

MinHash assigns sets to groups. It affects only performance, never which documents match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nephra.llm.arrays import (
    lookup_sorted,
    list_array,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    slice_by_size,
    sorted_distinct,
    struct_array,
    take_rows,
    window_hashes,
)
from nephra.llm.components import (
    connected_components,
    label_local_components,
    to_star_edges,
)
from nephra.llm.shingles import ShingleSets, count_singleton_tokens, describe_sets
from nephra.llm.tasks import (
    limit_arrow_batch_bytes,
    map_texts,
    salt_skewed_keys,
    sanitize_text,
    with_struct_fields,
)
from nephra.operators.joins import can_broadcast, keep_keys, join_lookup
from nephra.session import checkpoint

_BANDS, _HASHES_PER_BAND = 8, 2
_BLOCK_TOKENS = 1 << 17
_MATRIX_CELLS = 1 << 22

_LINKS = pa.schema({"left": pa.int64(), "right": pa.int64()})
_MEMBERS = pa.list_(
    pa.struct({"serial": pa.int64(), "id": pa.int64(), "tokens": pa.binary()})
)
_BLOCKS = pa.schema(
    {
        **dict.fromkeys(("block", "group", "smallest", "largest"), pa.int64()),
        "members": _MEMBERS,
        "roots": pa.list_(pa.int64()),
        "union": pa.list_(pa.int64()),
    }
)
_PROBES = pa.schema(
    {
        **dict.fromkeys(("block", "group", "token", "smallest", "largest"), pa.int64()),
        "queries": pa.list_(pa.int64()),
    }
)


class _BlockMembers(NamedTuple):
    ids: np.ndarray
    sets: ShingleSets

    @classmethod
    def of(cls, members: pa.Array) -> _BlockMembers:
        return cls(
            members.field("id").to_numpy(), ShingleSets.unpack(members.field("tokens"))
        )


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, col_slice: slice
) -> np.ndarray:
    matrix = np.zeros((num_rows, col_slice.stop - col_slice.start), np.float32)
    in_slice = (col_slice.start <= columns) & (columns < col_slice.stop)
    matrix[rows[in_slice], columns[in_slice] - col_slice.start] = 1
    return matrix


def find_similar_pairs(
    queries: ShingleSets, members: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of (query, member) pairs with a Jaccard similarity of at least ``threshold``.

    Only queries with enough overlap with the union of the members are compared pairwise.
    """
    in_union = lookup_sorted(sorted_distinct(members.tokens), queries.tokens) >= 0
    overlap_bounds = row_sums(in_union.astype(np.int64), queries.offsets)
    candidates = np.flatnonzero(
        overlap_bounds * threshold.denominator >= queries.sizes * threshold.numerator
    )
    if not len(candidates):
        return candidates, candidates
    shared_tokens = sorted_distinct(queries.tokens[in_union])
    queries = ShingleSets(*take_rows(*queries, candidates))
    matrix_args = [
        (
            offsets_to_row_indices(sets.offsets),
            lookup_sorted(shared_tokens, sets.tokens),
            len(sets.sizes),
        )
        for sets in (queries, members)
    ]
    overlaps = np.zeros((len(candidates), len(members.sizes)), np.int64)
    for col_slice in slice_by_size(
        np.full(len(shared_tokens), sum(overlaps.shape)), _MATRIX_CELLS
    ):
        overlaps += (
            _build_incidence_matrix(*matrix_args[0], col_slice)
            @ _build_incidence_matrix(*matrix_args[1], col_slice).T
        ).astype(np.int64)
    union_sizes = queries.sizes[:, None] + members.sizes - overlaps
    rows, columns = np.nonzero(
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )
    return candidates[rows], columns


def _flat_map_rows(
    df: DataFrame, func: Callable[..., list], schema: pa.Schema
) -> DataFrame:
    """Call ``func`` with each row's fields and concatenate the columns it returns. Each row holds whole blocks."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                pa.record_batch(func(*fields), schema=schema)
                for fields in zip(*batch.columns)
            ]
            yield from pa.Table.from_batches(
                results, schema
            ).combine_chunks().to_batches()

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _build_banded_sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Compute ``tokens`` and MinHash LSH ``bands`` for the given ids. Similar sets are likely to share a band."""

    def compute_sketches(batch: pa.Array) -> pa.Array:
        sets = ShingleSets.of_texts(batch, width)
        is_nonempty = sets.sizes > 0
        minhashes = np.zeros((_HASHES_PER_BAND * _BANDS, len(batch)), np.uint64)
        for row, multiplier in zip(
            minhashes, mix64(np.arange(len(minhashes))) | np.uint64(1)
        ):
            row[is_nonempty] = np.minimum.reduceat(
                sets.tokens.view(np.uint64) * multiplier, sets.offsets[:-1][is_nonempty]
            )
        bands = (
            window_hashes(minhashes, _HASHES_PER_BAND)[::_HASHES_PER_BAND]
            .T.ravel()
            .view(np.int64)
        )
        bands = list_array(bands, _BANDS * np.arange(len(batch) + 1))
        return struct_array(
            tokens=sets.pack(),
            size=sets.sizes,
            fingerprint=sets.fingerprints(),
            bands=bands,
        )

    schema = "tokens binary, size long, fingerprint binary, bands array<long>"
    sketches = with_struct_fields(
        keep_keys(texts, ids), map_texts(compute_sketches, schema, "text")
    ).drop("text")
    return checkpoint(
        sketches.where("size > 0").withColumn("serial", monotonically_increasing_id())
    )


def _form_blocks(
    partition: pa.ListScalar, representative: pa.ListScalar, threshold: Fraction
) -> list:
    """Cluster one partition's sets and store them as one block, or up to two if there is a representative.

    Sets connected to the representative join its group, so that group stays connected across partitions.
    The remaining sets form a separate group. A group's first block has the same id as the group.
    """
    all_members = pa.concat_arrays([partition.values, representative.values])
    ids, sets = _BlockMembers.of(all_members)
    serials = all_members.field("serial").to_numpy()
    roots = label_local_components(len(ids), *find_similar_pairs(sets, sets, threshold))
    roots[roots == roots[-1]] = len(ids) - 1
    connected_to_representative = (roots == len(partition))[: len(partition)]
    blocks = []
    for is_connected in np.unique(connected_to_representative):
        rows = np.flatnonzero(connected_to_representative == is_connected)
        block = serials[-1] if serials[-1] in serials[rows] else serials[rows[0]]
        sizes = sets.sizes[rows]
        token_union = sorted_distinct(take_rows(*sets, rows)[0])
        members = all_members.take(rows).to_pylist()
        group = serials[-1] if is_connected else block
        blocks.append(
            (
                block,
                group,
                sizes.min(),
                sizes.max(),
                members,
                ids[roots[rows]],
                token_union,
            )
        )
    return [[block[column] for block in blocks] for column in range(len(_BLOCKS))]


def _partition_by_band(
    sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Partition sets by their most frequent LSH band, so a large near-duplicate cluster lands in few bands.

    Skewed bands are salted into several partitions, and the band's most typical set is replicated to each one as
    its representative.
    """
    distinct_sets = sets.groupBy("fingerprint", "size", "bands").agg(
        F.min("serial").alias("serial")
    )
    candidate_bands = distinct_sets.select(
        "serial", "size", explode("bands").alias("band")
    )
    band_assignments = checkpoint(
        join_lookup(candidate_bands, candidate_bands.groupBy("band").count(), ["band"])
        .groupBy("serial", "size")
        .agg(
            F.max(struct("count", "band"))["band"].alias("band"),
            F.sum("count").alias("typicality"),
        )
    )
    weight = greatest(
        least("size", lit(_BLOCK_TOKENS)), lit(_BLOCK_TOKENS // block_sets)
    )
    salted = checkpoint(
        salt_skewed_keys(
            band_assignments, ["band"], _BLOCK_TOKENS, col("serial"), weight
        )
    )
    representatives = (
        salted.where("parts > 1")
        .groupBy("band", "parts")
        .agg(F.max(struct("typicality", "serial"))["serial"].alias("serial"))
        .select(
            "serial",
            "band",
            explode(sequence(lit(0), col("parts") - 1)).alias("part"),
            lit(True),
        )
    )
    member = struct("serial", "id", "tokens")
    is_representative = col("leads")
    partitions = (
        join_lookup(
            salted.select("serial", "band", "part", lit(False).alias("leads")).union(
                representatives
            ),
            sets,
            ["serial"],
        )
        .groupBy("band", "part")
        .agg(
            sort_array(collect_list(when(~is_representative, member))),
            collect_list(when(is_representative, member)),
        )
        .drop("band", "part")
    )
    return checkpoint(
        _flat_map_rows(
            partitions, lambda *fields: _form_blocks(*fields, threshold), _BLOCKS
        )
    )


def _build_probes(
    block: pa.Scalar,
    group: pa.Scalar,
    members: pa.Scalar,
    spread: pa.Scalar,
    threshold: Fraction,
) -> list:
    """Return a block's prefix-filter tokens, each with the ids of the sets that probe other groups with it.

    When a query matches a set of equal or greater size, at most ``max_missing`` of its tokens are absent from that
    set. A group whose union contains none of a prefix of ``max_missing + 1`` tokens can therefore be pruned. The
    prefix uses the rarest tokens, which usually appear in no other group.
    """
    ids, sets = _BlockMembers.of(members.values)
    shared_tokens, counts = (field.to_numpy() for field in spread.values.flatten())
    block_counts = np.append(counts, 0)[lookup_sorted(shared_tokens, sets.tokens)]
    rows = offsets_to_row_indices(sets.offsets)
    numerator, denominator = threshold.as_integer_ratio()
    max_missing = sets.sizes * (denominator - numerator) // (denominator + numerator)
    prefix_indices = np.lexsort((block_counts, rows))[
        concat_ranges(sets.offsets[:-1], max_missing + 1)
    ]
    probe_indices = prefix_indices[block_counts[prefix_indices] > 0]
    probe_indices = probe_indices[np.argsort(sets.tokens[probe_indices], kind="stable")]
    starts = np.flatnonzero(run_starts(sets.tokens[probe_indices]))
    sizes = sets.sizes[rows[probe_indices]]
    return [
        pa.repeat(block, len(starts)),
        pa.repeat(group, len(starts)),
        sets.tokens[probe_indices[starts]],
        np.minimum.reduceat(sizes, starts),
        np.maximum.reduceat(sizes, starts),
        list_array(ids[rows[probe_indices]], np.append(starts, len(probe_indices))),
    ]


def _find_candidate_groups(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """For each ``block`` and other ``group``, return the block's ``queries`` that pass the prefix and size filters."""
    postings = blocks.select(
        "block", "group", "smallest", "largest", explode("union").alias("token")
    )
    in_multiple_groups = F.min("group") < F.max("group")
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"), in_multiple_groups.alias("wide")
    )
    # Drop tokens found in only one group, since they cannot produce cross-group candidates.
    matrix = checkpoint(
        join_lookup(postings, token_stats.where("wide").drop("wide"), ["token"])
    )
    token_frequencies = matrix.groupBy("block").agg(
        sort_array(collect_list(struct("token", "holders")))
    )
    probes = _flat_map_rows(
        blocks.select("block", "group", "members").join(token_frequencies, "block"),
        lambda *fields: _build_probes(*fields, threshold),
        _PROBES,
    )
    inverted_index = matrix.groupBy("token", col("group").alias("other")).agg(
        F.min("smallest").alias("other_smallest"),
        F.max("largest").alias("other_largest"),
    )
    return (
        join_lookup(probes, inverted_index, ["token"])
        .where(
            (col("other") != col("group")) & (col("other_largest") >= col("smallest"))
        )
        .where(
            col("other_smallest") * threshold.numerator
            <= col("largest") * threshold.denominator
        )
        .groupBy("block", col("other").alias("group"))
        .agg(array_distinct(flatten(collect_set("queries"))).alias("queries"))
    )


def _open(candidates: DataFrame, blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the ``queries`` of each ``block`` with the ``target`` block's members and return the match edges."""

    def verify_candidates(
        query_members: pa.ListScalar, target_members: pa.ListScalar
    ) -> list:
        queries = _BlockMembers.of(query_members.values)
        members = _BlockMembers.of(target_members.values)
        left, right = find_similar_pairs(queries.sets, members.sets, threshold)
        return list(to_star_edges(queries.ids[left], members.ids[right]))

    query_sets = join_lookup(
        candidates, blocks.select("block", "members"), ["block"]
    ).select(
        "target",
        F.filter(
            "members", lambda member: array_contains("queries", member["id"])
        ).alias("asking"),
    )
    block_pairs = join_lookup(
        query_sets, blocks.select(col("block").alias("target"), "members"), ["target"]
    )
    return _flat_map_rows(
        block_pairs.select("asking", "members"), verify_candidates, _LINKS
    )


def _link_groups(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges with the same connected components as the full similarity graph of the blocks' sets.

    Each query is first compared with one block of each candidate group. A multi-block group is already connected,
    so its remaining blocks are checked only if the query is not yet in its component. This avoids all-pairs
    comparison within large clusters.
    """
    candidate_groups = checkpoint(_find_candidate_groups(blocks, threshold))
    intra_group_edges = blocks.select(inline(arrays_zip("members.id", "roots")))
    first_pass_edges = _open(
        candidate_groups.withColumnRenamed("group", "target"), blocks, threshold
    )
    components = checkpoint(
        connected_components(intra_group_edges.union(first_pass_edges))
    )

    remaining_blocks = blocks.where("block != `group`").select(
        "group", col("block").alias("target"), "roots"
    )
    group_roots = remaining_blocks.groupBy("group").agg(
        F.min(col("roots")[0]).alias("id")
    )
    group_components = group_roots.join(components, "id", "left").select(
        "group", coalesce("component", "id").alias("goal")
    )
    queries = join_lookup(candidate_groups, group_components, ["group"]).select(
        "block", "group", "goal", explode("queries").alias("id")
    )
    unresolved_queries = (
        join_lookup(queries, components, ["id"], "left")
        .where(coalesce("component", "id") != col("goal"))
        .groupBy("block", "group")
        .agg(collect_list("id").alias("queries"))
    )
    remaining_candidates = checkpoint(
        join_lookup(unresolved_queries, remaining_blocks.drop("roots"), ["group"])
    )
    return (
        components
        if remaining_candidates.isEmpty()
        else components.union(_open(remaining_candidates, blocks, threshold))
    )


def cluster_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    block_sets: int = 256,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles`` and ``component_id`` (the smallest key in its cluster).

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's shingles are its distinct
    n-grams of ``width`` words; a shorter text becomes a single shingle. Two texts match if the Jaccard similarity of
    their shingle sets is at least ``threshold`` (inclusive), and clusters are the connected components of those
    matches. Full texts are compared, and no match is missed. Shingles are compared by 64-bit hashes and whole sets
    by 128-bit hashes. A block holds about ``block_sets`` sets, or fewer if they are large.

    Null texts and texts without words have no shingles and match nothing, including each other. Rows with duplicate
    keys are all returned and share a component. A row with a null key has a null component and matches nothing.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit_arrow_batch_bytes(docs.sparkSession)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    set_metadata = checkpoint(describe_sets(texts, width))
    valid_sets = set_metadata.where("id IS NOT NULL AND size > 0")
    candidate_sets = checkpoint(
        valid_sets.join(
            count_singleton_tokens(texts, set_metadata, width),
            ["batch", "slot"],
            "left",
        )
        .groupBy("fingerprint", "size")
        .agg(
            F.min("id").alias("first"),
            F.min(coalesce("private", lit(0))).alias("private"),
        )
        .where(
            (col("size") - col("private")) * ratio.denominator
            >= col("size") * ratio.numerator
        )
    )
    duplicate_edges = join_lookup(
        valid_sets, candidate_sets.select("fingerprint", "first"), ["fingerprint"]
    ).select("id", "first")
    sets = _build_banded_sets(
        texts, candidate_sets.select(col("first").alias("id")), width
    )
    components = connected_components(
        duplicate_edges.union(
            _link_groups(_partition_by_band(sets, ratio, block_sets), ratio)
        )
    )
    return join_lookup(set_metadata, components, ["id"], "left").select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Keep the row with the smallest key in each ``cluster_near_duplicates`` cluster, with its columns unchanged.

    If several rows share that key, the one whose text sorts last is kept. All rows with a null key are kept.
    """
    clusters = cluster_near_duplicates(docs, key, text, width, threshold)
    is_canonical = col(key) == col("component_id")
    duplicates = checkpoint(
        clusters.groupBy(key, "component_id")
        .count()
        .where(~is_canonical | (col("count") > 1))
    )
    keys_to_drop = duplicates.select(key)
    repeated_keys = duplicates.where(is_canonical).select(key)
    keys_to_drop = (
        broadcast(keys_to_drop) if can_broadcast(keys_to_drop) else keys_to_drop
    )
    unique_docs = docs.join(keys_to_drop, docs[key] == keys_to_drop[key], "left_anti")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = (
        keep_keys(docs, repeated_keys)
        .groupBy(key)
        .agg(max_by(struct("*"), sanitize_text(text)).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))
