"""A cuckoo filter (Fan et al., 2014) and an exact content index that uses it as a prefilter."""

import random
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

SLOTS_PER_BUCKET = 4
MAX_KICKS = 100

_EMPTY = 0


class CuckooFilter:
    """A multiset of 16-bit digest fingerprints, each stored in one of two candidate buckets.

    There are no false negatives, and the false positive rate is at most about 1 in 8,000.
    """

    def __init__(self, slots: bytes):
        self._slots = array("H", slots)
        self.n_buckets = len(self._slots) // SLOTS_PER_BUCKET
        self._victims = random.Random(0)

    @classmethod
    def empty(cls, n_buckets: int) -> "CuckooFilter":
        """Create an empty filter. ``n_buckets`` must be a power of two."""
        return cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        return self._slot_for(digest, _fingerprint(digest)) is not None

    def home(self, digest: bytes) -> int:
        """Return the digest's primary bucket."""
        return int.from_bytes(digest[2:8]) % self.n_buckets

    def add(self, digest: bytes) -> bool:
        """Insert a digest, returning False on overflow.

        An overflow loses a fingerprint, so the filter must then be rebuilt.
        """
        fingerprint = _fingerprint(digest)
        bucket = self.home(digest)
        free_slot = self._slot_for(digest, _EMPTY)
        for _ in range(MAX_KICKS):
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = bucket * SLOTS_PER_BUCKET + self._victims.randrange(
                SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other_bucket(bucket, fingerprint)
            free_slot = self._slot_in(bucket, _EMPTY)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove one occurrence of a previously added digest."""
        self._slots[self._slot_for(digest, _fingerprint(digest))] = _EMPTY

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32) % self.n_buckets

    def _slot_for(self, digest: bytes, value: int) -> int | None:
        primary_bucket = self.home(digest)
        if (slot := self._slot_in(primary_bucket, value)) is not None:
            return slot
        return self._slot_in(
            self._other_bucket(primary_bucket, _fingerprint(digest)), value
        )

    def _slot_in(self, bucket: int, value: int) -> int | None:
        start = bucket * SLOTS_PER_BUCKET
        bucket_slots = self._slots[start : start + SLOTS_PER_BUCKET]
        return start + bucket_slots.index(value) if value in bucket_slots else None


def _fingerprint(digest: bytes) -> int:
    return int.from_bytes(digest[:2]) or 1


@dataclass(slots=True, eq=False)
class Entry:
    """An index entry: the content, its digest and a caller-defined integer value."""

    digest: bytes
    content: bytes
    value: int


class ContentIndex:
    """An exact content index that stores each entry in its digest's primary bucket.

    The filter rules out unseen content without reading the store. Hits are verified against the
    contents of the bucket, so fingerprint and digest collisions never merge different contents.
    """

    def __init__(self, slots: bytes | None = None, entries: Iterable[Entry] = ()):
        """Create an empty index, or restore one from its serialized filter and entries."""
        self._use(CuckooFilter(slots) if slots else CuckooFilter.empty(16), entries)

    def __iter__(self) -> Iterator[Entry]:
        return (entry for bucket in self._buckets for entry in bucket)

    def find(self, digest: bytes, content: bytes) -> Entry | None:
        """Return the entry with this content, or None if there is none."""
        if digest not in self.filter:
            return None
        candidates = self._buckets[self.filter.home(digest)]
        return next((entry for entry in candidates if entry.content == content), None)

    def insert(self, entry: Entry) -> None:
        """Add content that is not yet indexed. On overflow, rebuild the filter at twice the size."""
        self._buckets[self.filter.home(entry.digest)].append(entry)
        inserted = self.filter.add(entry.digest)
        while not inserted:
            self._use(CuckooFilter.empty(2 * self.filter.n_buckets), [*self])
            inserted = all(self.filter.add(stored.digest) for stored in self)

    def delete(self, entry: Entry) -> None:
        """Remove an existing entry."""
        self._buckets[self.filter.home(entry.digest)].remove(entry)
        self.filter.remove(entry.digest)

    def _use(self, cuckoo_filter: CuckooFilter, entries: Iterable[Entry]) -> None:
        self.filter = cuckoo_filter
        self._buckets = [[] for _ in range(cuckoo_filter.n_buckets)]
        for entry in entries:
            self._buckets[cuckoo_filter.home(entry.digest)].append(entry)
