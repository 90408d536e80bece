"""NumPy kernels that aggregate and prune pairs inside Spark tasks, one bounded block or batch at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelkin.operators.kernels import (
    to_binary_array,
    from_binary_array,
    factorize_ids,
    find_run_starts,
    squeezed,
    stable_argsort,
    decompress_array,
)

# Pickle these functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A SEEKER is paired with a link's whole audience, and a WITNESS only with its heavy (GIANT) entities.
# LISTED and GIANT entities generate no pairs of their own.
LISTED, GIANT, WITNESS, SEEKER = range(4)

# Neighbour rules as ``(k, min_common, keep_ties)`` tuples.
Rules = Sequence[tuple[int | None, int, bool]]

# Payload of a dated rating: its value in half stars, its ``side`` of the user's mean (0 equal, 1 below,
# 2 above), and the number of queried periods before and after its validity interval.
DATED_RATING_COLUMNS = ("halves", "side", "n_before", "n_after")
RAW_SUM_COLUMNS = ("n_common", "x", "y", "xy", "xx", "yy")

_BILLION = 10**9
_TERMS_PER_BATCH = 1 << 16
_EDGES_PER_BATCH = 1 << 20
# Ids that span less than this range fit in a sort key without factorizing.
_NARROW_ID_LIMIT = 1 << 38
# The largest unsigned integer that fits in one byte, two bytes, and so on.
_BYTE_MASKS = np.array([256**width - 1 for width in range(1, 9)], np.uint64)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _first_n_mask(groups: np.ndarray, n: int | None) -> np.ndarray:
    """Return a mask of the first ``n`` rows in each group. A group's rows must be contiguous."""
    mask = np.ones(len(groups), bool)
    if n is not None:
        mask[n:] = groups[n:] != groups[: max(len(groups) - n, 0)]
    return mask


def pack_audiences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one compressed row per ``block``, holding the audiences that its entities need for pairing.

    The input must contain every cell of the links it covers, with the columns ``link``, ``entity``, ``role``
    and ``block``, followed by any 64-bit payload columns.
    """
    buffered = list(filter(len, batches))
    if not buffered:
        return
    cells = pa.Table.from_batches(buffered)
    columns = [column.to_numpy() for column in cells.columns]
    order = np.lexsort((columns[1], columns[2] != GIANT, columns[0]))
    links, ids, roles, blocks, *payload = (column[order] for column in columns)
    starts = find_run_starts(links)
    sizes = np.diff(starts, append=len(links))
    link_idx = np.repeat(np.arange(len(starts)), sizes)
    roles[(roles == WITNESS) & (roles[starts] != GIANT)[link_idx]] = LISTED
    is_owner = (roles >= WITNESS) & (sizes > 1)[link_idx]
    if not is_owner.any():
        return
    dest_blocks, needed_links = np.divmod(
        np.unique(blocks[is_owner] * len(starts) + link_idx[is_owner]), len(starts)
    )
    # To aid compression, XOR-delta encode the ascending ids, which share their high bits, and byte-swap the
    # floats, which turns those with few significant bits into small integers.
    payload = [
        values.view(np.int64).byteswap() if values.dtype == np.float64 else values
        for values in payload
    ]
    for start, end in pairwise([*find_run_starts(dest_blocks), len(dest_blocks)]):
        block_links = needed_links[start:end]
        block = dest_blocks[start]
        cell_idx = _expand_ranges(starts[block_links], sizes[block_links])
        xor_deltas = ids[cell_idx]
        block_roles = roles[cell_idx]
        xor_deltas[1:] = xor_deltas[1:] ^ xor_deltas[:-1]
        block_roles[(blocks[cell_idx] != block) & (block_roles != GIANT)] = LISTED
        arrays = {
            "sizes": sizes[block_links],
            "flips": xor_deltas,
            "roles": block_roles,
        }
        arrays |= {
            name: values[cell_idx]
            for name, values in zip(cells.column_names[4:], payload)
        }
        compressed = {name: [squeezed(values)] for name, values in arrays.items()}
        yield pa.record_batch(
            {
                "block": np.array([block], np.int32),
                "last_id": ids[cell_idx[-1:]],
                **compressed,
            }
        )


def _select_neighbour_rows(
    owners: np.ndarray, scores: np.ndarray, n_common: np.ndarray, rules: Rules
) -> np.ndarray:
    """Return the indices of rows that are neighbours under any rule. Each owner's partners must ascend by id."""
    best_first = stable_argsort(owners * (_BILLION + 1) + scores)[::-1]
    is_neighbour = np.zeros(len(owners), bool)
    for k, min_common, keep_ties in rules:
        rows = (
            best_first
            if min_common == 1
            else best_first[n_common[best_first] >= min_common]
        )
        if len(rows) and not keep_ties:
            rows = rows[find_run_starts(owners[rows], scores[rows])]
        is_neighbour[rows[_first_n_mask(owners[rows], k)]] = True
    return np.flatnonzero(is_neighbour)


def _find_positive_pairs(
    keys: np.ndarray, own: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pair keys with positive cosine similarity, the similarities scaled by 10**9, and the term counts."""
    order = stable_argsort(keys)
    keys = keys[order]
    own = own[order]
    other = other[order]
    is_first = np.append(True, keys[1:] != keys[:-1])
    pair_idx = is_first.cumsum() - 1
    starts = np.append(np.flatnonzero(is_first), len(keys))
    dot_products = np.bincount(pair_idx, own * other)
    positive = np.flatnonzero(dot_products > 0)
    norms = np.sqrt(np.bincount(pair_idx, own * own)[positive]) * np.sqrt(
        np.bincount(pair_idx, other * other)[positive]
    )
    scores = (dot_products[positive] / norms * _BILLION + 0.5).astype(np.int64)
    positive = positive[scores > 0]
    scores = scores[scores > 0]
    return keys[starts[positive]], scores, starts[positive + 1] - starts[positive]


def _unpack_audiences(packed: pa.Table) -> tuple[np.ndarray, ...]:
    """Decode audience starts and sizes, member roles, the distinct ids, and each member's index into those ids."""
    sizes = decompress_array(packed["sizes"])
    roles = decompress_array(packed["roles"]).astype(np.int8)
    xor_deltas = decompress_array(packed["flips"])
    ends = np.cumsum(
        [np.frombuffer(blob.as_buffer(), np.int32, 2)[1] for blob in packed["flips"]]
    )
    xor_deltas[ends[:-1]] ^= packed["last_id"].to_numpy()[:-1]
    return (
        sizes.cumsum() - sizes,
        sizes,
        roles,
        *factorize_ids(np.bitwise_xor.accumulate(xor_deltas, out=xor_deltas)),
    )


def _search_block(packed: pa.Table, rules: Rules) -> Iterator[tuple[np.ndarray, ...]]:
    starts, sizes, roles, ids, members = _unpack_audiences(packed)
    values = decompress_array(packed["value"]).byteswap(inplace=True).view(np.float64)
    heavy_idx = np.flatnonzero(roles == GIANT)
    is_heavy = np.zeros(len(ids), bool)
    is_query = np.zeros(len(ids), bool)
    is_heavy[members[heavy_idx]], is_query[members[roles == SEEKER]] = True, True
    n_heavy = np.bincount(
        starts.searchsorted(heavy_idx, "right") - 1, minlength=len(sizes)
    )

    owner_cells = np.flatnonzero(roles >= WITNESS)
    owner_cells = owner_cells[stable_argsort(members[owner_cells])]
    links = starts.searchsorted(owner_cells, "right") - 1
    lengths = np.where(roles[owner_cells] == SEEKER, sizes[links], n_heavy[links])
    owner_starts = find_run_starts(members[owner_cells])
    batch_starts = owner_starts[
        find_run_starts((lengths.cumsum() - lengths)[owner_starts] // _TERMS_PER_BATCH)
    ]
    for start, end in pairwise([*batch_starts, len(owner_cells)]):
        cells = owner_cells[start:end]
        counts = lengths[start:end]
        other_cells = _expand_ranges(starts[links[start:end]], counts)
        min_owner = members[owner_cells[start]]
        keys = (
            np.repeat((members[cells] - min_owner) * len(ids), counts)
            + members[other_cells]
        )
        keys, scores, n_common = _find_positive_pairs(
            keys, np.repeat(values[cells], counts), values[other_cells]
        )
        owners = keys // len(ids)
        owners, others = owners + min_owner, keys - owners * len(ids)
        directions = (owners, others, is_query[owners] & (owners != others)), (
            others,
            owners,
            is_heavy[others],
        )
        for users, partners, is_wanted in directions:
            rows = np.flatnonzero(is_wanted)
            rows = rows[
                _select_neighbour_rows(
                    users[rows] - users.min(initial=len(ids)),
                    scores[rows],
                    n_common[rows],
                    rules,
                )
            ]
            yield ids[users[rows]], ids[partners[rows]], n_common[rows], scores[
                rows
            ] / _BILLION


def best_in_audiences(
    batches: Iterator[pa.RecordBatch], rules: Rules
) -> Iterator[pa.RecordBatch]:
    """Search all packed audiences of a block for each ``SEEKER``'s neighbours and each ``GIANT``'s local candidates."""
    buffered = list(filter(len, batches))
    if buffered:
        columns = zip(*_search_block(pa.Table.from_batches(buffered), rules))
        yield pa.record_batch(
            [*map(np.concatenate, columns)],
            ["user_id", "other_id", "n_common", "similarity"],
        )


def sum_as_of(
    batches: Iterator[pa.RecordBatch], min_common: int, n_ties: int | None
) -> Iterator[pa.RecordBatch]:
    """Compute point-in-time ``RAW_SUM_COLUMNS`` for the candidate neighbours in a block.

    The input holds all of the block's packed ratings (``DATED_RATING_COLUMNS``) and as-of queries (``moment``).
    Partners with one shared movie either tie at 1 or are not similar, so only the ``n_ties`` highest ids are kept.
    """
    buffered = list(filter(len, batches))
    if not any(batch["moment"].null_count for batch in buffered):
        return
    table = pa.Table.from_batches(buffered)
    packed = table.filter(table["moment"].is_null())
    queries = table["moment"].drop_null().combine_chunks()
    starts, sizes, roles, ids, members = _unpack_audiences(packed)
    half_stars, sides, n_before, n_after = (
        decompress_array(packed[name]) for name in DATED_RATING_COLUMNS
    )
    owner_cells = np.flatnonzero(roles == SEEKER)
    owner_cells = owner_cells[stable_argsort(members[owner_cells])]
    links = starts.searchsorted(owner_cells, "right") - 1
    users, owners, periods_before, periods_after = (
        column.to_numpy() for column in queries.flatten()
    )
    owner_starts, owner_ends = (
        ids[members[owner_cells]].searchsorted(owners, side)
        for side in ("left", "right")
    )
    term_offsets = np.append(0, sizes[links].cumsum())
    n_terms = term_offsets[owner_ends] - term_offsets[owner_starts]

    def is_valid_at(cells: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
        return (n_before[cells] <= periods_before[query_idx]) & (
            n_after[cells] <= periods_after[query_idx]
        )

    for start, end in pairwise(
        [*find_run_starts((n_terms.cumsum() - n_terms) // _TERMS_PER_BATCH), len(users)]
    ):
        counts = owner_ends[start:end] - owner_starts[start:end]
        idx, query_idx = _expand_ranges(owner_starts[start:end], counts), np.repeat(
            np.arange(start, end), counts
        )
        is_valid = is_valid_at(owner_cells[idx], query_idx)
        idx, query_idx = idx[is_valid], query_idx[is_valid]
        counts = sizes[links[idx]]
        other_cells, cells, query_idx = (
            _expand_ranges(starts[links[idx]], counts),
            np.repeat(owner_cells[idx], counts),
            np.repeat(query_idx, counts),
        )
        others = members[other_cells]
        terms = np.flatnonzero(
            is_valid_at(other_cells, query_idx) & (others != members[cells])
        )
        if not len(terms):
            continue
        keys = (query_idx - start) * len(ids) + others
        terms = terms[stable_argsort(keys[terms])]
        pair_starts = find_run_starts(keys[terms])
        n_common, first_terms = (
            np.diff(pair_starts, append=len(terms)),
            terms[pair_starts],
        )
        keep_mask = n_common >= max(min_common, 2)
        if min_common == 1:
            tied = np.flatnonzero(
                (n_common == 1)
                & (sides[cells[first_terms]] & sides[other_cells[first_terms]] > 0)
            )[::-1]
            keep_mask[tied[_first_n_mask(query_idx[first_terms[tied]], n_ties)]] = True
        terms, first_terms, n_common = (
            terms[np.repeat(keep_mask, n_common)],
            first_terms[keep_mask],
            n_common[keep_mask],
        )
        if len(first_terms):
            x, y = half_stars[cells[terms]] / 2, half_stars[other_cells[terms]] / 2
            sums = [
                np.add.reduceat(term, n_common.cumsum() - n_common)
                for term in (x, y, x * y, x * x, y * y)
            ]
            columns = (
                users[query_idx[first_terms]],
                ids[others[first_terms]],
                n_common,
                *sums,
            )
            yield pa.record_batch(
                list(columns), ["user_id", "other_id", *RAW_SUM_COLUMNS]
            )


def _select_top_edges(edges: pa.RecordBatch, rules: Rules) -> pa.RecordBatch:
    by_id = stable_argsort(factorize_ids(edges["other_id"].to_numpy())[1])
    owners, score_ranks = (
        factorize_ids(edges[name].to_numpy())[1][by_id]
        for name in ("user_id", "similarity")
    )
    return edges.take(
        by_id[
            _select_neighbour_rows(
                owners, score_ranks, edges["n_common"].to_numpy()[by_id], rules
            )
        ]
    )


def trim_edges(
    batches: Iterator[pa.RecordBatch], rules: Rules
) -> Iterator[pa.RecordBatch]:
    """Drop edges that cannot be neighbours because other edges in the same partition outrank them."""
    buffered, n_buffered = [], 0
    for batch in filter(len, batches):
        buffered = [*buffered, batch]
        n_buffered = n_buffered + len(batch)
        if n_buffered >= _EDGES_PER_BATCH:
            buffered = [_select_top_edges(pa.concat_batches(buffered), rules)]
            if 2 * len(buffered[0]) > _EDGES_PER_BATCH:
                yield buffered.pop()
            n_buffered = sum(map(len, buffered))
    if buffered:
        yield _select_top_edges(pa.concat_batches(buffered), rules)


def _select_top_sums(
    sums: Sequence[np.ndarray], n: int | None
) -> Iterator[pa.RecordBatch]:
    users, _, pct_sums, counts = sums
    rows = np.arange(len(users))
    if n is not None:
        lifts = np.floor(pct_sums / counts * _BILLION + 0.5)
        rows = np.flatnonzero(lifts > 0)
        distinct_lifts, lift_ranks = factorize_ids(-lifts[rows])
        rows = rows[
            stable_argsort(
                factorize_ids(users[rows])[1] * len(distinct_lifts) + lift_ranks
            )
        ]
        rows = rows[_first_n_mask(users[rows], n)]
    if len(rows):
        starts = find_run_starts(users[rows], np.arange(len(rows)) // _TERMS_PER_BATCH)
        list_arrays = [
            pa.ListArray.from_arrays(np.append(starts, len(rows)), column[rows])
            for column in sums[1:]
        ]
        yield pa.record_batch(
            [users[rows[starts]], *list_arrays],
            ["user_id", "movie_ids", "pct_sums", "counts"],
        )


def pack_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each history's ascending ``movie_ids`` and their ``ratings`` in a few bytes per movie.

    ``gaps`` holds the variable-width deltas between ids. Each byte of ``marks`` holds a delta's width and the rating.
    """
    for batch in filter(len, batches):
        movies = batch["movie_ids"].flatten().to_numpy()
        half_stars = 2 * batch["ratings"].flatten().to_numpy()
        if not np.isin(half_stars, np.arange(11)).all():
            raise ValueError("a rating matrix must hold half stars only")
        lengths = batch["ratings"].value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths
        deltas = np.diff(movies, prepend=0)
        deltas[starts] = movies[starts]
        last_byte_idx = _BYTE_MASKS.searchsorted(deltas.view(np.uint64))
        delta_bytes = deltas.view(np.uint8).reshape(-1, 8)[
            np.arange(8) <= last_byte_idx[:, None]
        ]
        headers = to_binary_array(
            (8 * half_stars + last_byte_idx).astype(np.uint8), starts
        )
        packed = to_binary_array(
            delta_bytes, np.append(0, (last_byte_idx + 1).cumsum())[starts]
        )
        yield batch.drop_columns(["movie_ids", "ratings"]).append_column(
            "marks", headers
        ).append_column("gaps", packed)


def _unpack_histories(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Decode each packed rating's target user, movie and percent deviation from the mean (NaN if the mean is 0)."""
    headers, delta_bytes = (
        from_binary_array(pa.chunked_array([batch[name]]), np.uint8)
        for name in ("marks", "gaps")
    )
    lengths = batch["n_movies"].to_numpy()
    last_byte_idx = (headers & 7).astype(np.int64)
    words = np.ndarray(
        len(delta_bytes), np.uint64, np.pad(delta_bytes, (0, 8)), strides=(1,)
    )
    deltas = (
        words[(last_byte_idx + 1).cumsum() - last_byte_idx - 1]
        & _BYTE_MASKS[last_byte_idx]
    ).view(np.int64)
    prefix_sums = deltas.cumsum()
    starts = lengths.cumsum() - lengths
    movies = prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], lengths)
    means = batch["mean_rating"].to_numpy(zero_copy_only=False)
    means = np.repeat(np.where(means == 0, np.nan, means), lengths)
    return (
        np.repeat(batch["user_id"].to_numpy(), lengths),
        movies,
        100 * ((headers >> 3) / 2 - means) / means,
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split packed histories into batches whose ratings fit in the CPU cache."""
    for batch in filter(len, batches):
        starts = find_run_starts(
            batch["n_movies"].to_numpy().cumsum() // _TERMS_PER_BATCH
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def sum_histories(
    batches: Iterator[pa.RecordBatch], n: int | None
) -> Iterator[pa.RecordBatch]:
    """Aggregate the packed histories of each user's neighbours by movie. A user's rows must be contiguous.

    If ``n`` is set, keep each user's top ``n`` movies by positive lift, breaking ties by lowest id.
    """
    pending_sums = [
        np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int64)
    ]
    for batch in _split_batches(batches):
        users, movies, pcts = _unpack_histories(batch)
        users, movies, pcts, counts = map(
            np.concatenate,
            zip(pending_sums, (users, movies, pcts, np.ones_like(movies))),
        )
        fits_sort_key = int(movies.max()) - int(movies.min()) < _NARROW_ID_LIMIT
        movie_codes = (
            movies - movies.min() if fits_sort_key else factorize_ids(movies)[1]
        )
        keys = (
            np.append(0, users[1:] != users[:-1]).cumsum() * (movie_codes.max() + 1)
            + movie_codes
        )
        order = stable_argsort(keys)
        starts = find_run_starts(keys[order])
        sums = [column[order[starts]] for column in (users, movies)]
        # Nulls arrive as NaN. As in SQL, a sum ignores them and is null only if all its terms are.
        pcts = pcts[order]
        sums += [
            np.add.reduceat(column, starts)
            for column in (np.nan_to_num(pcts), counts[order])
        ]
        if np.isnan(pcts).any():
            sums[2][np.logical_and.reduceat(np.isnan(pcts), starts)] = np.nan
        last_user_start = (sums[0] == users[-1]).argmax()
        pending_sums = [column[last_user_start:] for column in sums]
        yield from _select_top_sums([column[:last_user_start] for column in sums], n)
    yield from _select_top_sums(pending_sums, n)
