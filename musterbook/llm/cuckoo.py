"""A digest index shard that checks a cuckoo filter before looking up its stored keys.

Based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

import random
from array import array

_BUCKET_SLOTS = 4
_INITIAL_BUCKETS = 16
_MAX_EVICTIONS = 500
_EMPTY_SLOT = 0
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15  # 2^64 divided by the golden ratio


class CuckooFilter:
    """An approximate set of 64-bit digests stored as 16-bit fingerprints. The false positive rate is about 0.01%."""

    def __init__(self, slots: bytes = bytes(2 * _BUCKET_SLOTS * _INITIAL_BUCKETS)):
        self._slots = array("H", slots)
        self._bucket_mask = len(self._slots) // _BUCKET_SLOTS - 1
        self._chance = random.Random(0)

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: int) -> bool:
        fingerprint, buckets = self._place(digest)
        return any(fingerprint in self._bucket(bucket) for bucket in buckets)

    def insert(self, digest: int) -> bool:
        """Insert a digest. Return False on overflow: a fingerprint was lost, and the filter must be rebuilt."""
        fingerprint, buckets = self._place(digest)
        if any(self._replace(bucket, _EMPTY_SLOT, fingerprint) for bucket in buckets):
            return True
        bucket = self._chance.choice(buckets)
        for _ in range(_MAX_EVICTIONS):
            slot = bucket * _BUCKET_SLOTS + self._chance.randrange(_BUCKET_SLOTS)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                return True
        return False

    def remove(self, digest: int) -> None:
        """Remove a previously inserted digest. Removing any other may delete a colliding digest's fingerprint."""
        fingerprint, buckets = self._place(digest)
        if not any(
            self._replace(bucket, fingerprint, _EMPTY_SLOT) for bucket in buckets
        ):
            raise KeyError(digest)

    def _place(self, digest: int) -> tuple[int, tuple[int, int]]:
        hashed = digest * _HASH_MULTIPLIER % (1 << 64)
        fingerprint = hashed >> 48 or 1
        bucket = hashed >> 24 & self._bucket_mask
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * _HASH_MULTIPLIER >> 32 & self._bucket_mask)

    def _bucket(self, bucket: int) -> array:
        return self._slots[bucket * _BUCKET_SLOTS : (bucket + 1) * _BUCKET_SLOTS]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._bucket(bucket)
        if old in slots:
            self._slots[bucket * _BUCKET_SLOTS + slots.index(old)] = new
        return old in slots


class DigestShard:
    """A shard's stored keys with their reference counts (``copies``), and a ``filter`` kept in sync with them."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.copies: dict[int, int] = {}

    def insert(self, digest: int, copies: int) -> bool:
        """Add copies of a digest and return whether any would be a filter hit if inserted one at a time."""
        filter_hit = digest in self.filter
        if filter_hit and digest in self.copies:
            self.copies[digest] += copies
        else:
            self.copies[digest] = copies
            if not self.filter.insert(digest):
                self._grow()
        return filter_hit or copies > 1

    def delete(self, digest: int, copies: int) -> None:
        """Decrement a digest's reference count and remove it once no copies remain. Unknown digests are ignored."""
        if digest in self.copies:
            self.copies[digest] -= copies
            if self.copies[digest] <= 0:
                del self.copies[digest]
                self.filter.remove(digest)

    def _grow(self) -> None:
        """Build a larger filter from the stored keys, since fingerprints cannot be rehashed into more buckets."""
        while True:
            self.filter = CuckooFilter(bytes(2 * len(bytes(self.filter))))
            if all(map(self.filter.insert, self.copies)):
                return
