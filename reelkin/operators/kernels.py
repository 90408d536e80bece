"""NumPy kernels that run inside Spark tasks, on one Arrow batch or bounded group at a time."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions are pickled by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INITIAL_BLOCK_SIZE = 128
_MAX_BLOCK_SIZE = 4_096
_PRODUCTS_PER_BATCH = 1 << 16
_QUERIES_PER_MERGE = 1_024
_NUM_NEAREST_PIVOTS = 4
_BOUND_TOLERANCE = 1e-7
_TIE_TOLERANCE = 1e-15
_PIVOT_ITERATIONS = 5
_SYSTEMS_PER_BATCH = 2_048
_VALUES_PER_MESSAGE = 1 << 20

# Columns of the ratings that are shuffled to each ALS block.
BLOCK_RATING_COLUMNS = ("is_whole", "entity_id", "other_id", "reader", "rating")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D array."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert an array to an Arrow column with one list per index of its first axis."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].size, matrix.ravel()
    )


def to_binary_array(values: np.ndarray, starts: Sequence[int] = (0,)) -> pa.BinaryArray:
    """Split an array at row offsets ``starts`` into raw bytes, which avoids per-element processing in the JVM."""
    offsets = (np.append(starts, len(values)) * values[0].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, values.tobytes()))],
    )


def from_binary_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column written by ``to_binary_array`` into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def squeezed(values: np.ndarray) -> bytes:
    """Compress 64-bit values with zstd, one byte plane at a time, dropping high bytes that are zero in all values."""
    width = max(1, (int(values.view(np.uint64).max()).bit_length() + 7) // 8)
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
    frames = [pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes]
    return b"".join([np.array(planes.shape, np.int32).tobytes(), *frames])


def decompress_array(column: pa.ChunkedArray) -> np.ndarray:
    """Decompress a column of blobs written by ``squeezed`` into one flat int64 array."""
    chunks = [
        (*np.frombuffer(blob, np.int32, 2).tolist(), blob[8:])
        for blob in column.to_pylist()
    ]
    values = np.zeros((sum(n for _, n, _ in chunks), 8), np.uint8)
    offset = 0
    for width, n, compressed in chunks:
        planes = np.frombuffer(
            pa.decompress(compressed, width * n, "zstd"), np.uint8
        ).reshape(width, n)
        for byte_index, plane in enumerate(planes):
            values[offset : offset + n, byte_index] = plane
        offset += n
    return values.view(np.int64).ravel()


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal keys."""
    return np.flatnonzero(
        np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    When key and index fit in 63 bits, they are packed together so that a much faster plain sort can be used.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return keys.argsort(kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and each input id's index into them."""
    encoded = pa.array(ids).dictionary_encode()
    distinct, codes = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, codes[encoded.indices.to_numpy()]


def introduce(
    batches: Iterator[pa.RecordBatch], kernel: Callable
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to each batch of a group's probe rows (``visitor``) and its buffered build rows (``resident``).

    Input must be grouped by key and salt, with the build rows first in each group.
    """
    current_group, buffered = None, []
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        salts = batch["salt"].to_numpy()
        for start, end in pairwise([*find_run_starts(keys, salts), len(batch)]):
            if (keys[start], salts[start]) != current_group:
                current_group = (keys[start], salts[start])
                buffered = []
            split = start + batch["visitor"][start:end].null_count
            if start < split:
                buffered.append(
                    pa.RecordBatch.from_struct_array(batch["resident"][start:split])
                )
            if buffered and split < end:
                yield kernel(
                    pa.RecordBatch.from_struct_array(batch["visitor"][split:end]),
                    pa.concat_batches(buffered),
                )


def build_normal_equations(
    counts: np.ndarray, vectors: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Sum the outer products ``v [v, target]`` over each run of ``counts`` rows into a k by k + 1 matrix."""
    augmented = np.column_stack([vectors, targets])
    starts = counts.cumsum() - counts
    systems = np.empty((len(counts), vectors.shape[1], augmented.shape[1]))
    for count in np.unique(counts):
        indices = np.flatnonzero(counts == count)
        if indices[-1] - indices[0] < len(indices):
            runs = augmented[starts[indices[0]] : starts[indices[-1]] + count].reshape(
                len(indices), count, -1
            )
        else:
            runs = augmented[starts[indices, None] + np.arange(count)]
        systems[indices] = runs[:, :, :-1].transpose(0, 2, 1) @ runs
    return systems


def solve_ridge(systems: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve each system from ``build_normal_equations`` with its penalty added to the diagonal."""
    k = systems.shape[1]
    return np.linalg.solve(
        systems[:, :, :k] + penalties[:, None, None] * np.eye(k), systems[:, :, k:]
    )


def _pack_by_block(ratings: pa.RecordBatch) -> pa.RecordBatch:
    blocks = ratings["block"].to_numpy()
    order = stable_argsort(blocks.astype(np.int64))
    starts = find_run_starts(blocks[order])
    columns = {
        name: ratings[name].cast(pa.int64()).to_numpy()
        for name in BLOCK_RATING_COLUMNS[:-1]
    }
    # Byte-swapping turns a float with few significant bits into a small integer, which compresses well.
    columns["rating"] = ratings["rating"].to_numpy().view(np.int64).byteswap()
    payload = {
        name: [*map(squeezed, np.split(values[order], starts[1:]))]
        for name, values in columns.items()
    }
    return pa.record_batch({"block": blocks[order[starts]], **payload})


def deal_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the ratings' ``BLOCK_RATING_COLUMNS`` into a few rows of bounded size per ``block``."""
    buffered, n_buffered = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _VALUES_PER_MESSAGE:
            yield _pack_by_block(pa.concat_batches(buffered))
            buffered, n_buffered = [], 0
    if buffered:
        yield _pack_by_block(pa.concat_batches(buffered))


def pack_block(chunks: pa.Table) -> pa.Table:
    """Pack one block's ``deal_ratings`` output into a single row, ordered by rating count and then ``entity_id``.

    A rating's slot is the index of its ``other_id`` among the block's distinct values. An entity's readers are the
    blocks on the other side of the factorisation that contain its ratings.
    """
    columns = {name: decompress_array(chunks[name]) for name in BLOCK_RATING_COLUMNS}
    entity_codes = factorize_ids(columns["entity_id"])[1]
    slots = factorize_ids(columns.pop("other_id"))[1]
    entity_ranks, order = stable_argsort(stable_argsort(np.bincount(entity_codes)))[
        entity_codes
    ], stable_argsort(slots)
    order = order[
        stable_argsort(
            (entity_ranks * (columns["reader"].max() + 1) + columns["reader"])[order]
        )
    ]
    columns = {name: values[order] for name, values in columns.items()}
    columns["reader"], columns["rating"] = columns["reader"].astype(np.int32), columns[
        "rating"
    ].byteswap().view(np.float64)
    starts = find_run_starts(columns["entity_id"])
    reader_starts = find_run_starts(columns["entity_id"], columns["reader"])
    entity_columns = {
        "entity_id": columns["entity_id"][starts],
        "n_ratings": np.diff(starts, append=len(order)),
        "is_whole": columns["is_whole"][starts].astype(bool),
        "readers": pa.ListArray.from_arrays(
            reader_starts.searchsorted([*starts, len(order)]),
            columns["reader"][reader_starts],
        ),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in entity_columns.items()
    }
    binary_columns = {
        "slots": to_binary_array(slots[order].astype(np.int32)),
        "ratings": to_binary_array(columns["rating"]),
    }
    return pa.table({"block": chunks["block"][:1], **list_columns, **binary_columns})


def pack_messages(vectors: pa.Table) -> pa.Table:
    """Pack the ``ids`` and ``vectors`` needed by each ``block`` in ``readers`` into a few rows of bounded size."""
    ids = vectors["entity_id"].to_numpy()
    factors = to_matrix(vectors["factors"])
    readers = vectors["readers"].combine_chunks()
    blocks = readers.flatten().to_numpy()
    source_rows = np.repeat(np.arange(len(ids)), readers.value_lengths())
    order = blocks.argsort(kind="stable")
    step = math.ceil(_VALUES_PER_MESSAGE / factors.shape[1])
    messages = []
    for chunk in np.split(order, range(step, len(order), step)):
        starts = find_run_starts(blocks[chunk])
        rows = source_rows[chunk]
        payload = {
            "ids": to_binary_array(ids[rows], starts),
            "vectors": to_binary_array(factors[rows], starts),
        }
        messages.append(pa.record_batch({"block": blocks[chunk[starts]], **payload}))
    return pa.Table.from_batches(messages)


def pack_compressed_messages(vectors: pa.Table) -> pa.Table:
    """Build messages with ``pack_messages`` and compress their payloads losslessly."""
    messages = pack_messages(vectors)
    payload = {
        name: [
            squeezed(np.frombuffer(raw.as_buffer(), np.int64)) for raw in messages[name]
        ]
        for name in ("ids", "vectors")
    }
    return pa.table({"block": messages["block"], **payload})


def build_outgoing_messages(
    solved: pa.Table,
    split_ids_by_reader: Mapping[int, Sequence[int]],
    regularisation: float,
) -> pa.Table:
    """Build compressed messages with a block's solved factors and its partial systems for entities split across blocks.

    Each reader receives the partial systems listed for it in ``split_ids_by_reader``. A partial system includes
    its share of the penalty and is sent as k + 1 columns, each keyed by the entity's id.
    """
    is_whole = solved["is_whole"].to_numpy()
    if is_whole.all():
        return pack_compressed_messages(solved)
    partials, messages = solved.filter(~is_whole), []
    ids = partials["entity_id"].to_numpy()
    systems = to_matrix(partials["factors"])
    k = math.isqrt(systems.shape[1])
    penalties = (
        regularisation
        * partials["n_ratings"].to_numpy()[:, None, None]
        * np.eye(k + 1, k)
    )
    columns = systems.reshape(-1, k, k + 1).transpose(0, 2, 1) + penalties
    for reader, split_ids in split_ids_by_reader.items():
        is_needed = np.isin(ids, split_ids)
        if is_needed.any():
            payload = {
                "ids": squeezed(ids[is_needed].repeat(k + 1)),
                "vectors": squeezed(columns[is_needed].ravel()),
            }
            messages.append({"block": reader, **payload})
    partial_messages = pa.Table.from_pylist(
        messages,
        pa.schema({"block": pa.int32(), "ids": pa.binary(), "vectors": pa.binary()}),
    )
    return (
        pa.concat_tables(
            [pack_compressed_messages(solved.filter(is_whole)), partial_messages]
        )
        if is_whole.any()
        else partial_messages
    )


def _unpack_received_vectors(messages: pa.Table) -> np.ndarray:
    """Decode the vectors from ``build_outgoing_messages`` in ascending id order.

    A split entity's vector is solved from the sum of its partial systems.
    """
    ids = decompress_array(messages["ids"])
    rows = decompress_array(messages["vectors"]).view(np.float64).reshape(len(ids), -1)
    order = ids.argsort(kind="stable")
    bounds = np.append(find_run_starts(ids[order]), len(ids))
    k = rows.shape[1]
    vectors = rows.take(order[bounds[:-1]], axis=0)
    for split_index in np.flatnonzero(np.diff(bounds) > 1):
        partials = rows[order[bounds[split_index] : bounds[split_index + 1]]].reshape(
            -1, k + 1, k
        )
        # Sort the terms so every reader gets an identical floating-point sum regardless of message order.
        system = np.sort(partials, axis=0).sum(axis=0).T
        vectors[split_index] = np.linalg.solve(system[:, :k], system[:, k])
    return vectors


def solve_block(block: pa.Table, messages: pa.Table, regularisation: float) -> pa.Table:
    """Solve for the ``factors`` of a packed block's entities.

    The compressed ``messages`` must contain exactly the vectors that the block's ratings reference.
    An entity that also has ratings in other blocks gets its unsolved partial system instead of factors.
    """
    entities = pa.table(
        {
            name: block[name][0].values
            for name in ("entity_id", "n_ratings", "is_whole", "readers")
        }
    )
    counts = entities["n_ratings"].to_numpy()
    is_whole = entities["is_whole"].to_numpy()
    slots = from_binary_array(block["slots"], np.int32)
    ratings = from_binary_array(block["ratings"], np.float64)
    fixed_factors = _unpack_received_vectors(messages)
    offsets = np.append(0, counts.cumsum())
    chunks = []
    for start, end in pairwise(
        [
            *find_run_starts(np.arange(len(counts)) // _SYSTEMS_PER_BATCH, is_whole),
            len(counts),
        ]
    ):
        rows = slice(offsets[start], offsets[end])
        systems = build_normal_equations(
            counts[start:end], fixed_factors.take(slots[rows], axis=0), ratings[rows]
        )
        result = (
            solve_ridge(systems, regularisation * counts[start:end])
            if is_whole[start]
            else systems
        )
        chunks.append(to_list_array(result))
    return entities.append_column("factors", pa.chunked_array(chunks))


def sort_by_norm_desc(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ids and vectors by descending norm, then ascending id."""
    order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
    return ids[order], vectors[order]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


def _find_nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Return each vector's nearest pivot index. Random ``draws`` break ties so that duplicate vectors can be split."""
    cosines = unit_vectors @ pivots.T
    tie_counts = (
        ~(cosines < cosines.max(axis=1, keepdims=True) - _TIE_TOLERANCE)
    ).cumsum(axis=1)
    return (tie_counts > (draws % tie_counts[:, -1])[:, None]).argmax(axis=1)


def choose_pivots(node: pa.RecordBatch, sample: pa.RecordBatch) -> pa.RecordBatch:
    """Choose ``n_pivots`` unit (or zero) vectors for one node by spherical k-means on a sample of its vectors."""
    sample = sample.sort_by("draw")
    unit_vectors = _normalize_vectors(to_matrix(sample["vector"]))
    draws = sample["draw"].to_numpy()
    pivots = unit_vectors[: node["n_pivots"][0].as_py()]
    indices = np.arange(len(pivots))
    for _ in range(_PIVOT_ITERATIONS):
        pivots = _normalize_vectors(
            (indices[:, None] == _find_nearest_pivots(unit_vectors, pivots, draws))
            @ unit_vectors
        )
    return pa.record_batch(
        {
            "node": sample["node"][: len(pivots)],
            "place": indices,
            "pivot": to_list_array(pivots),
        }
    )


def _move_to_children(
    rows: pa.RecordBatch, children: pa.RecordBatch, child_indices: np.ndarray
) -> pa.RecordBatch:
    for target_col, source_col in {"node": "child", "is_inner": "is_inner"}.items():
        if target_col in rows.column_names:
            rows = rows.set_column(
                rows.column_names.index(target_col),
                target_col,
                children[source_col].take(child_indices),
            )
    return rows


def to_nearest_child(rows: pa.RecordBatch, children: pa.RecordBatch) -> pa.RecordBatch:
    """Set each row's ``node`` to the child with the nearest ``pivot``, and add the ``angle`` to that pivot."""
    children = children.sort_by("child")
    unit_vectors = _normalize_vectors(to_matrix(rows["vector"]))
    pivots = to_matrix(children["pivot"])
    nearest = _find_nearest_pivots(unit_vectors, pivots, rows["draw"].to_numpy())
    # Cone bounds are never negative, so a zero vector is already covered and need not widen its cone.
    cosines = np.where(
        unit_vectors.any(axis=1), (unit_vectors * pivots[nearest]).sum(axis=1), 1.0
    )
    return _move_to_children(rows, children, nearest).append_column(
        "angle", pa.array(np.arccos(cosines.clip(-1.0, 1.0)))
    )


def to_nearby_children(
    queries: pa.RecordBatch, children: pa.RecordBatch, least_size: int, n_leaves: int
) -> pa.RecordBatch:
    """Route each query to its nearest child or, if that child is a leaf, to at most ``n_leaves`` nearest leaves.

    Children smaller than ``least_size`` are skipped. If all are smaller, the largest are used.
    """
    sizes = children["size"].to_numpy()
    children = children.filter(sizes >= min(least_size, sizes.max())).sort_by("child")
    unit_vectors = _normalize_vectors(to_matrix(queries["vector"]))
    pivots = to_matrix(children["pivot"])
    nearest = _find_nearest_pivots(unit_vectors, pivots, queries["draw"].to_numpy())
    is_leaf = ~np.asarray(children["is_inner"])
    cosines = np.where(
        is_leaf & is_leaf[nearest, None], unit_vectors @ pivots.T, -np.inf
    )
    cosines[np.arange(len(queries)), nearest] = np.inf
    top_children = np.argsort(-cosines, axis=1)[:, :n_leaves]
    rows, ranks = np.nonzero(
        np.take_along_axis(cosines, top_children, axis=1) > -np.inf
    )
    return _move_to_children(queries.take(rows), children, top_children[rows, ranks])


def to_promising_children(
    queries: pa.RecordBatch, children: pa.RecordBatch
) -> pa.RecordBatch:
    """Route each query to every child whose dot product upper bound exceeds the query's ``floor``."""
    cones = (
        to_matrix(children["pivot"]),
        children["radius"].to_numpy(),
        children["length"].to_numpy(),
    )
    bounds = compute_cone_bounds(to_matrix(queries["vector"]), *cones)
    rows, child_indices = np.nonzero(bounds > queries["floor"].to_numpy()[:, None])
    return _move_to_children(queries.take(rows), children, child_indices)


def compute_cone_bounds(
    queries: np.ndarray, pivots: np.ndarray, radii: np.ndarray, max_norms: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the dot product between each query and any vector in each sibling cone.

    A cone's vectors lie within its angular radius of its pivot, and on that pivot's side of the hyperplane halfway
    to any other pivot. The radius and the hyperplanes to the query's nearest pivots give a lower bound on the angle
    between those vectors and the query.
    """
    cosines = (_normalize_vectors(queries) @ pivots.T).clip(-1.0, 1.0)
    pivot_distances = (
        np.linalg.norm(pivots[:, None] - pivots, axis=2) + _BOUND_TOLERANCE
    )
    plane_distances = np.zeros_like(cosines)
    for pivot_indices in np.argsort(-cosines, axis=1)[:, :_NUM_NEAREST_PIVOTS].T:
        margins = np.take_along_axis(cosines, pivot_indices[:, None], axis=1) - cosines
        plane_distances = np.maximum(
            plane_distances, margins / pivot_distances[pivot_indices]
        )
    min_angles = np.maximum(
        np.arccos(cosines) - radii, np.arcsin(np.minimum(plane_distances, 1.0))
    )
    max_cosines = np.maximum(np.cos(min_angles), 0.0) + _BOUND_TOLERANCE
    return np.linalg.norm(queries, axis=1, keepdims=True) * max_norms * max_cosines


def find_top_dot_products(
    queries: np.ndarray, items: np.ndarray, n: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``n`` dot products above its threshold, in descending order, and their item indices.

    ``items`` must be sorted by descending norm, so that a query can stop early once no remaining item can beat
    its current n-th best. Missing products are padded with negative infinity; ties go to the earlier item.
    """
    products = np.full((len(queries), n), -np.inf)
    indices = np.zeros((len(queries), n), dtype=np.int64)
    query_norms = np.linalg.norm(queries, axis=1) * (1 + _BOUND_TOLERANCE)
    start, block_size = 0, max(n, _INITIAL_BLOCK_SIZE)
    while start < len(items):
        block = np.ascontiguousarray(items[start : start + block_size].T)
        active = np.flatnonzero(query_norms * np.linalg.norm(items[start]) > thresholds)
        for offset in range(0, len(active), _QUERIES_PER_MERGE):
            rows = active[offset : offset + _QUERIES_PER_MERGE]
            hit_rows, hit_columns, values = _find_products_above_thresholds(
                queries[rows], block, thresholds[rows]
            )
            if len(values):
                # Round so that floating-point error, which varies with the batch shape, does not decide ties.
                _merge_top_products(
                    products,
                    indices,
                    rows[hit_rows],
                    start + hit_columns,
                    values.round(12),
                )
        thresholds = np.maximum(thresholds, products[:, -1])
        start = start + block_size
        block_size = min(2 * block_size, _MAX_BLOCK_SIZE)
    return products, indices


def _find_products_above_thresholds(
    queries: np.ndarray, block: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the rows, columns and values of ``queries @ block`` above each row's threshold, using cache-sized tiles."""
    width = block.shape[1]
    step = math.ceil(_PRODUCTS_PER_BATCH / width)
    hits, values = [], []
    for start in range(0, len(queries), step):
        tile = queries[start : start + step] @ block
        tile_hits = np.flatnonzero(tile > thresholds[start : start + step, None])
        hits.append(start * width + tile_hits)
        values.append(tile.ravel()[tile_hits])
    return *np.divmod(np.concatenate(hits), width), np.concatenate(values)


def _merge_top_products(
    products: np.ndarray,
    indices: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
) -> None:
    """Merge new entries, which must be grouped by row, into the running top-n arrays in place."""
    n = products.shape[1]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    counts = np.diff(starts, append=len(rows))
    changed_rows = rows[starts]
    slots = np.repeat(np.arange(len(changed_rows)), counts), n + np.arange(
        len(rows)
    ) - np.repeat(starts, counts)
    merged = np.full((len(changed_rows), n + counts.max()), -np.inf)
    merged_indices = np.zeros(merged.shape, dtype=np.int64)
    merged[:, :n], merged_indices[:, :n] = products[changed_rows], indices[changed_rows]
    merged[slots], merged_indices[slots] = values, columns
    order = np.argsort(-merged, axis=1, kind="stable")[:, :n]
    products[changed_rows] = np.take_along_axis(merged, order, axis=1)
    indices[changed_rows] = np.take_along_axis(merged_indices, order, axis=1)


def _to_dense_matrix(
    key_lists: pa.Array, columns: np.ndarray, values: pa.Array | None = None
) -> np.ndarray:
    """Build a dense matrix with a row per key list and its ``values`` (or ones) in the matching sorted ``columns``."""
    keys = key_lists.flatten().to_numpy()
    matrix = np.zeros((len(key_lists), len(columns)))
    rows = np.repeat(np.arange(len(key_lists)), key_lists.value_lengths().fill_null(0))
    indices = columns.searchsorted(keys).clip(max=len(columns) - 1)
    is_match = columns[indices] == keys
    matrix[rows[is_match], indices[is_match]] = (
        1.0 if values is None else values.flatten().to_numpy()[is_match]
    )
    return matrix


def best_on_hubs(
    queries: pa.RecordBatch,
    leaf: pa.RecordBatch,
    k: int | None,
    min_common: int,
    keep_ties: bool,
) -> pa.RecordBatch:
    """Find each query's neighbours in one leaf by cosine similarity over the hubs their ``leaning`` vectors share.

    Excludes the query's ``taken`` ids, candidates with a ``barred`` hub, and similarities below ``least``.
    """
    leaf = leaf.sort_by("item_id")
    (query_hubs, query_values), (leaf_hubs, leaf_values) = (
        queries["leaning"].flatten(),
        leaf["leaning"].flatten(),
    )
    ids = leaf["item_id"].to_numpy()
    hubs = np.unique(leaf_hubs.flatten())
    x = _to_dense_matrix(query_hubs, hubs, query_values)
    y = _to_dense_matrix(leaf_hubs, hubs, leaf_values).T
    has_x = _to_dense_matrix(query_hubs, hubs)
    has_y = _to_dense_matrix(leaf_hubs, hubs).T
    products, n_common = x @ y, has_x @ has_y
    is_allowed = (
        _to_dense_matrix(queries["barred"], hubs) @ has_y
        + _to_dense_matrix(queries["taken"], ids)
        == 0
    )
    is_candidate = is_allowed & (products > 0) & (n_common >= min_common)
    norms = np.sqrt(x * x @ has_y) * np.sqrt(has_x @ (y * y))
    similarities = (
        np.floor(
            np.divide(products, norms, out=np.zeros_like(products), where=is_candidate)
            * 1e9
            + 0.5
        )
        / 1e9
    )

    order = similarities.argsort(axis=1, kind="stable")[:, ::-1]
    ranked = np.take_along_axis(similarities, order, axis=1)
    keep_mask = (ranked > 0) & (ranked >= queries["least"].to_numpy()[:, None])
    if not keep_ties:
        keep_mask[:, 1:] &= ranked[:, 1:] < ranked[:, :-1]
    rows, ranks = np.nonzero(keep_mask & (keep_mask.cumsum(axis=1) <= (k or len(ids))))
    columns = order[rows, ranks]
    edges = (
        queries["user_id"].take(rows),
        ids[columns],
        n_common[rows, columns].astype(np.int64),
        ranked[rows, ranks],
    )
    return pa.record_batch(
        list(edges), ["user_id", "other_id", "n_common", "similarity"]
    )
