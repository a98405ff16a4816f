"""Shuffle each shard's anchors to their index buckets, packing many anchors into each row (a packet).

The numbers of shards and buckets both grow with the corpus, so an all-to-all exchange would soon leave one anchor per
packet. Above `DIRECT_BITS`, the shuffle therefore has two stages: shards send packets to bucket groups, and a *relay*
repartitions each shard group's packets by bucket. The fan-out of each stage is about the square root of the number of
buckets, which keeps packets large.

Each entry is a hash with a *tag* in the bits above it. Before the relay, the tag is the destination bucket's index in
its group. After the relay, it is the source shard's index in its group. Direct routing uses no tag.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slopewise.llm.arrays import to_list_array, counts_to_offsets, run_starts

PACKETS = "bucket long, shard long, probes binary, blocks binary, doc_ids array<long>, places array<long>"

# With at most 2^DIRECT_BITS buckets, shards send packets directly and skip the relay.
DIRECT_BITS = 10

# Number of hash bits that identify a block within its bucket. A probe uses the leading PROBE_BITS of those.
BLOCK_BITS = 32
PROBE_BITS = 24


@dataclass(frozen=True)
class BucketRouting:
    """Routing scheme for 2^`bucket_bits` buckets, with buckets and shards both in groups of 2^`tag_bits`."""

    bucket_bits: int
    tag_bits: int

    @classmethod
    def between(cls, n_shards: int) -> BucketRouting:
        bits = n_shards.bit_length()
        return cls(bits, bits // 2 if bits > DIRECT_BITS else 0)

    def send(
        self, shard: int, probes: np.ndarray, blocks: np.ndarray, first_bucket: int = 0
    ) -> pa.Table:
        """Build one packet per bucket group from `probes` and `(hash, doc_id, place)` blocks, both sorted ascending.

        The bits above `PROBE_BITS` or `BLOCK_BITS` hold the packet address, relative to `first_bucket`, and the tag.
        """
        probe_bits = PROBE_BITS + self.tag_bits
        block_bits = BLOCK_BITS + self.tag_bits
        addresses = probes >> probe_bits, blocks[0] >> block_bits
        buckets = np.union1d(*(addrs[run_starts(addrs)] for addrs in addresses))
        n_probes, n_blocks = (
            np.diff(addrs.searchsorted(buckets, "right"), prepend=0)
            for addrs in addresses
        )
        return pa.table(
            {
                "bucket": first_bucket + buckets,
                "shard": np.full(len(buckets), shard),
                "probes": _packed(probes, probe_bits, n_probes),
                "blocks": _packed(blocks[0], block_bits, n_blocks),
                "doc_ids": to_list_array(blocks[1], n_blocks),
                "places": to_list_array(blocks[2], n_blocks),
            }
        )

    def relay(self, packets: pa.Table) -> pa.Table:
        """Repartition the packets sent from one shard group to one bucket group into one packet per bucket."""
        first_bucket = packets["bucket"][0].as_py() << self.tag_bits
        first_shard = packets["shard"][0].as_py() >> self.tag_bits << self.tag_bits

        def reroute_entries(name: str, bits: int) -> np.ndarray:
            shards, buckets, hashes = self._entries(packets, name, bits)
            return (buckets << self.tag_bits | (shards - first_shard)) << bits | hashes

        blocks = np.stack(
            [reroute_entries("blocks", BLOCK_BITS), *_flatten_origins(packets)]
        )
        blocks = blocks.take(np.argsort(blocks[0]), axis=1)
        return self.send(
            first_shard,
            np.sort(reroute_entries("probes", PROBE_BITS)),
            blocks,
            first_bucket,
        )

    def receive(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack one bucket's packets into `(hash, shard)` probes and `(hash, doc_id, shard, place)` blocks."""
        first_shards, tags, hashes = self._entries(packets, "probes", PROBE_BITS)
        probes = np.stack([hashes, first_shards + tags])
        first_shards, tags, hashes = self._entries(packets, "blocks", BLOCK_BITS)
        doc_ids, positions = _flatten_origins(packets)
        return probes, np.stack([hashes, doc_ids, first_shards + tags, positions])

    def _entries(
        self, packets: pa.Table, name: str, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack a binary column, returning the packet's `shard`, the tag and the hash for each entry."""
        byte_width = math.ceil((bits + self.tag_bits) / 8)
        packed_bytes = np.frombuffer(
            b"".join(packets[name].to_pylist()), np.uint8
        ).reshape(-1, byte_width)
        entries = (
            np.pad(packed_bytes, ((0, 0), (0, 8 - byte_width))).ravel().view("<i8")
        )
        shards = np.repeat(
            packets["shard"].to_numpy(),
            pc.binary_length(packets[name]).to_numpy() // byte_width,
        )
        return shards, entries >> bits, entries & ((1 << bits) - 1)


def _packed(values: np.ndarray, bits: int, counts: np.ndarray) -> pa.Array:
    """Pack the low `bits` of each value into as few bytes as possible, grouping consecutive values by `counts`."""
    byte_width = math.ceil(bits / 8)
    packed_bytes = (
        (values & ((1 << bits) - 1))
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :byte_width]
        .tobytes()
    )
    offsets = (byte_width * counts_to_offsets(counts)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, pa.py_buffer(offsets), pa.py_buffer(packed_bytes)],
    )


def _flatten_origins(packets: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(packets[name]).to_numpy() for name in ("doc_ids", "places")]
