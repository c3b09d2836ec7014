"""SHA-256 of many short messages at once, with hash states that can be stored and resumed.

Every message here is a sequence of 64-byte blocks, each the hex text of one digest, so
a state between two blocks is eight 32-bit words and nothing else.  Arrays hold one
message per column: states are ``(8, n)``, blocks ``(16, n)``.
"""

from __future__ import annotations

import math

import numpy as np

_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, math.isqrt(n) + 1))]


def _cube_root(value: int) -> int:
    low, high = 0, 1 << 40
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**3 <= value else (low, middle - 1)
    return low


# The standard's constants: the first 32 fractional bits of roots of the first primes.
START = np.array([math.isqrt(p << 64) & 0xFFFFFFFF for p in _PRIMES[:8]], np.uint32)[:, None]
ROUNDS = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in _PRIMES], np.uint32)
_HEX = np.frombuffer(b"".join(b"%02x" % byte for byte in range(256)), ">u2").astype(np.uint32)


def _turn(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> np.uint32(bits)) | (words << np.uint32(32 - bits))


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states after one more block each."""
    schedule = list(blocks)
    for at in range(16, 64):
        early, late = schedule[at - 15], schedule[at - 2]
        near = _turn(early, 7) ^ _turn(early, 18) ^ (early >> np.uint32(3))
        far = _turn(late, 17) ^ _turn(late, 19) ^ (late >> np.uint32(10))
        schedule.append(schedule[at - 16] + near + schedule[at - 7] + far)
    a, b, c, d, e, f, g, h = states
    for constant, word in zip(ROUNDS, schedule):
        first = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + ((e & f) ^ (~e & g)) + constant + word
        second = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) ^ (a & c) ^ (b & c))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h])


def finish(states: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Digests, as ``(8, n)`` words, of messages of ``n_blocks`` blocks that led to ``states``."""
    last = np.zeros((16, states.shape[1]), np.uint32)
    last[0] = 1 << 31
    bits = np.asarray(n_blocks, np.uint64) * np.uint64(512)
    last[14], last[15] = bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF)
    return absorb(states, last)


def hex_blocks(digests: np.ndarray) -> np.ndarray:
    """The lowercase hex text of each digest as a block."""
    octets = [(digests >> np.uint32(shift)) & np.uint32(255) for shift in (24, 16, 8, 0)]
    pairs = [(_HEX[octets[0]] << np.uint32(16)) | _HEX[octets[1]], (_HEX[octets[2]] << np.uint32(16)) | _HEX[octets[3]]]
    return np.stack(pairs, axis=1).reshape(16, digests.shape[1])


def from_bytes(digests: list[bytes]) -> np.ndarray:
    """Digests or states of 32 bytes as ``(8, n)`` words."""
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8).T.astype(np.uint32)


def to_bytes(words: np.ndarray) -> list[bytes]:
    """The inverse of :func:`from_bytes`."""
    data = words.T.astype(">u4").tobytes()
    return [data[at : at + 32] for at in range(0, len(data), 32)]
