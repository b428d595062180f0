"""Per-block steps of a PageRank iteration, for blocks of nodes and of pools (accumulators).

Two blocks are connected by *channels*, which both store in the same order. A message between them
is therefore a plain array of rank contributions, without any ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHANNEL = ["peer", "route", "channel"]
MESSAGE_COLUMNS = "block int, sender int, amounts binary"
# Arrays stored per block. The first three have one entry per endpoint, the others one per peer.
ARRAYS = {
    "slots": np.int32,
    "opens": bool,
    "weights": float,
    "peers": np.int32,
    "starts": np.int32,
}


def pack(ends: pa.Table) -> pa.Table:
    """Pack a block's channel endpoints into one row, with ``keys`` in slot order."""
    ends = ends.sort_by([(name, "ascending") for name in (*CHANNEL, "key")])

    def encode_column(name: str) -> pa.DictionaryArray:
        return ends[name].combine_chunks().dictionary_encode()

    changes = [
        np.diff(encode_column(name).indices.to_numpy(), prepend=-1) for name in CHANNEL
    ]
    is_channel_start = np.any(changes, axis=0)
    peers, peer_offsets = np.unique(
        ends["peer"].to_numpy()[is_channel_start], return_index=True
    )
    keys = encode_column("key")
    slots = keys.indices.to_numpy() + len(keys.dictionary) * ends["private"].to_numpy()
    arrays = zip(
        ARRAYS.items(),
        (slots, is_channel_start, ends["weight"].to_numpy(), peers, peer_offsets),
    )
    packed = {name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays}
    key_list = pa.ListArray.from_arrays([0, len(keys.dictionary)], keys.dictionary)
    return pa.table({"block": ends["block"][:1], **packed, "keys": key_list})


def pay_in(
    base: float, damping: float, nodes: pa.Table, messages: pa.Table
) -> pa.Table:
    """Send a weighted share of each node's updated rank to each of its pools."""
    endpoint_ranks = _ranks(base, damping, nodes, messages)[_read_array(nodes, "slots")]
    return _send(nodes, endpoint_ranks * _read_array(nodes, "weights"))


def pay_out(pools: pa.Table, messages: pa.Table) -> pa.Table:
    """Send back each pool's total, minus the channel's own weighted contribution."""
    slots = _read_array(pools, "slots")
    contributions = _receive(pools, messages)
    return _send(
        pools,
        np.bincount(slots, contributions)[slots]
        - contributions * _read_array(pools, "weights"),
    )


def ranks(base: float, damping: float, nodes: pa.Table, messages: pa.Table) -> pa.Table:
    """Return each ``node`` with its ``rank`` computed from the incoming messages."""
    keys = nodes["keys"][0].values
    return pa.table({"node": keys, "rank": _ranks(base, damping, nodes, messages)})


def _ranks(
    base: float, damping: float, nodes: pa.Table, messages: pa.Table
) -> np.ndarray:
    return base + damping * np.bincount(
        _read_array(nodes, "slots"), _receive(nodes, messages)
    )


def _receive(block: pa.Table, messages: pa.Table) -> np.ndarray:
    """Decode the incoming messages into one amount per endpoint."""
    is_channel_start = _read_array(block, "opens")
    if not messages.num_rows:
        return np.zeros(len(is_channel_start))
    amounts = np.frombuffer(b"".join(messages.sort_by("sender")["amounts"].to_pylist()))
    return amounts[is_channel_start.cumsum() - 1]


def _send(block: pa.Table, amounts: np.ndarray) -> pa.Table:
    """Sum the endpoint amounts per channel and build one message per peer block."""
    totals = np.add.reduceat(amounts, np.flatnonzero(_read_array(block, "opens")))
    payloads = [
        chunk.tobytes() for chunk in np.split(totals, _read_array(block, "starts")[1:])
    ]
    sender = pa.repeat(block["block"][0], len(payloads))
    return pa.table(
        {"block": _read_array(block, "peers"), "sender": sender, "amounts": payloads}
    )


def _read_array(block: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(block[name][0].as_py(), ARRAYS[name])
