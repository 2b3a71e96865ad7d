"""Poisson bootstrap: per-row sample counts drawn from a Poisson distribution with mean 1.

The generator is WELL19937c (Panneton, L'Ecuyer and Matsumoto, 2006), which NumPy lacks. MLlib
samples with it, so a given seed produces the same forest as in MLlib. The random stream is split
into substreams that advance in lockstep, each initialized by jump-ahead (Haramoto et al., 2008).
Multiple seeds are also vectorized together, which gives long vectors with fewer jumps per seed.

A state is a column of 32-bit words, oldest first. Polynomials over GF(2) are stored as integers
with one bit per coefficient.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import cycle, islice, tee
from typing import NamedTuple

import numpy as np

from tracklake.kernels.vectors import row_slices, blocked_transpose

_DEGREE = 19937
_STATE_WORDS = 624

# Polynomials are reduced modulo a byte-aligned multiple of the characteristic polynomial.
_POLYNOMIAL_BYTES = _DEGREE // 8 + 1

# Apart from the newest word, a step reads only words that are more than this many steps old.
_MAX_STEPS_PER_BATCH = 64

# Two steps produce one uniform variate, and one bit records whether it ends a Poisson draw.
_STEPS_PER_BYTE = 16

# These batch sizes keep the operands in the CPU cache.
_STEP_BATCH_WORDS = 65_536
_JUMP_BATCH_WORDS = 78
_SUBSTREAMS_PER_BATCH = 64

# A substream may start mid-draw, but any uniform below 1/e ends a draw. Substreams overlap by this
# many uniforms; the probability that none of them is below 1/e is 1e-28.
_OVERLAP = 140

# Shorter substreams need fewer steps but more jumps. This multiple of sqrt(draws) balances both.
_SUBSTREAM_FACTOR = 10


class Substreams(NamedTuple):
    """Substream length in uniforms, and byte-encoded polynomials that skip 0, 1, ... substreams."""

    length: int
    jumps: np.ndarray


def plan_stretches(draws: int, num_seeds: int = 1) -> Substreams:
    """Plan substreams for about `draws` draws per seed, tuned for `num_seeds` seeds at a time."""
    length = math.ceil(_SUBSTREAM_FACTOR * math.sqrt(draws * num_seeds))
    jump, num_jumps = 1, 2 * draws // length + 2
    for bit in f"{2 * length:b}":
        jump = _polynomial_to_int(
            _multiply_polynomials(
                _polynomial_to_bytes(jump)[None],
                _multiply_by_x(jump) if int(bit) else jump,
            )
        )
    jumps = np.stack([_polynomial_to_bytes(1), _polynomial_to_bytes(jump)])
    while remaining := num_jumps - len(jumps):
        next_jumps = _multiply_polynomials(
            jumps[1:][: min(remaining, _SUBSTREAMS_PER_BATCH)],
            _polynomial_to_int(jumps[-1]),
        )
        jumps = np.vstack([jumps, next_jumps])
    return Substreams(length, jumps)


def poisson_draws(seed: int, count: int, substreams: Substreams) -> np.ndarray:
    """Return the first `count` draws for a seed. The result is independent of `substreams`."""
    return next(draws_by_seed({seed: count}, substreams))


def draws_by_seed(
    counts: Mapping[int, int], substreams: Substreams
) -> Iterator[np.ndarray]:
    """Yield the first `counts[seed]` draws for each seed, in order."""
    rounds = tee(
        _iter_draw_end_bits([*map(_init_state, counts)], substreams), len(counts)
    )
    for seed_idx, count in enumerate(counts.values()):
        draws = np.empty(count, np.uint8)
        filled = 0
        last_end = -1
        stream = _concat_substreams(
            (bits[:, seed_idx] for bits in rounds[seed_idx]), substreams.length
        )
        while filled < count:
            is_end = next(stream)
            end_indices = np.append(last_end, np.flatnonzero(is_end)[: count - filled])
            draws[filled : filled + len(end_indices) - 1] = np.diff(end_indices) - 1
            filled = filled + len(end_indices) - 1
            last_end = end_indices[-1] - len(is_end)
        yield draws


def _concat_substreams(
    rounds: Iterable[np.ndarray], length: int
) -> Iterator[np.ndarray]:
    """Yield the end-of-draw flags of one seed's substreams in order, with overlaps removed."""
    offset = 0
    for end_bits in rounds:
        for chunk in row_slices(end_bits.shape[1], _SUBSTREAMS_PER_BATCH):
            for substream in blocked_transpose(end_bits[:, chunk]):
                yield np.unpackbits(substream).view(bool)[offset : length + _OVERLAP]
                offset = _OVERLAP


def _iter_draw_end_bits(
    start_states: Sequence[np.ndarray], substreams: Substreams
) -> Iterator[np.ndarray]:
    """Yield one bit per uniform, set if it ends a draw by taking the running product below 1/e.

    The iterator is infinite. Each round covers all substreams and is indexed by byte, start state
    and substream.
    """
    threshold = np.array(math.exp(-1))
    num_bytes = math.ceil((substreams.length + _OVERLAP) / 8)
    while True:
        jumped = [_jump_ahead(state, substreams.jumps) for state in start_states]
        states, start_states = np.hstack([s[:, :-1] for s in jumped]), [
            s[:, -1:] for s in jumped
        ]
        end_bits = np.zeros((num_bytes, states.shape[1]), np.uint8)
        carry = np.ones(states.shape[1])
        chunks = row_slices(num_bytes, _steps_per_batch(states) // _STEPS_PER_BYTE)
        for chunk, uniforms in zip(chunks, _iter_uniforms(states)):
            flags = np.empty(uniforms.shape, bool)
            for products, is_end in zip(uniforms, flags):
                products *= carry
                carry[:] = np.less(products, threshold, is_end)
                np.maximum(carry, products, out=carry)
            packed = end_bits[chunk]
            for bit in range(8):
                packed += packed
                packed += flags[bit : 8 * len(packed) : 8].view(np.uint8)
        yield end_bits.reshape(num_bytes, len(start_states), -1)


def _init_state(seed: int) -> np.ndarray:
    words = list(divmod(seed % 2**64, 2**32))
    for i in range(2, _STATE_WORDS):
        signed = (words[-2] ^ 2**31) - 2**31
        words.append((1812433253 * (signed ^ signed >> 30) + i) % 2**32)
    return np.array(words, np.uint32)[::-1, None]


def _steps_per_batch(states: np.ndarray) -> int:
    num_bytes = _STEP_BATCH_WORDS // (_STEPS_PER_BYTE * states.shape[1])
    return min(_STEPS_PER_BYTE * max(num_bytes, 1), _MAX_STEPS_PER_BATCH)


def _iter_steps(states: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Advance indefinitely in batches, yielding new history words and each step's newest word.

    Both arrays are views that later batches overwrite. History is stored in a ring buffer whose
    start is mirrored past its end.
    """
    steps = _steps_per_batch(states)
    ring_size = _STATE_WORDS + -_STATE_WORDS % steps + steps
    ring = np.empty((ring_size + steps, states.shape[1]), np.uint32)
    newest = np.empty_like(ring[: steps + 1])
    scratch = np.empty_like(ring[0])
    ring[ring_size - _STATE_WORDS + 1 : ring_size], newest[-1] = states[:-1], states[-1]
    words, next_words = newest[:-1], newest[1:]
    word_pairs = [*zip(words, next_words)]
    by_9, by_21, by_25 = (np.array(bits, np.uint32) for bits in (9, 21, 25))
    xor = np.bitwise_xor
    lshift = np.left_shift
    rshift = np.right_shift
    for start in cycle(range(0, ring_size, steps)):
        new_history, lag_70, lag_179, lag_449, lag_622, lag_623 = (
            ring[(start - lag) % ring_size :][:steps]
            for lag in (0, 70, 179, 449, 622, 623)
        )
        z1 = lag_70 ^ lag_70 >> 27
        z2 = lag_179 >> 9 ^ lag_449 ^ lag_449 >> 1
        newest[0] = newest[-1]
        xor(z1, z2, new_history)
        xor(lag_623 & 0x80000000, lag_622 & 0x7FFFFFFF, next_words)
        next_words ^= z1 << 9
        next_words ^= z2 << 21
        next_words ^= new_history >> 21
        for word, next_word in word_pairs:
            next_word ^= lshift(word, by_9, scratch)
            next_word ^= rshift(
                xor(lshift(word, by_25, scratch), word, scratch), by_21, scratch
            )
        new_history ^= words
        new_history ^= words << 25
        if not start:
            ring[ring_size:] = new_history
        yield new_history, next_words


def _advance(state: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Advance one state at least `steps` steps. Return its history and each step's newest word."""
    history, newest = [state[:-1]], [state[-1:]]
    for new_history, next_words in islice(
        _iter_steps(state), math.ceil(steps / _steps_per_batch(state))
    ):
        history.append(new_history.copy())
        newest.append(next_words.copy())
    return np.vstack(history).ravel(), np.vstack(newest).ravel()


def _iter_uniforms(states: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of uniforms for all states indefinitely, using two tempered words per value."""
    for _, newest in _iter_steps(states):
        words = newest ^ newest << 7 & 0xE46E1700
        words ^= words << 15 & 0x9B868000
        words >>= 6
        uniforms = words[1::2].view(np.int32) * 2.0**-26
        uniforms += words[::2].view(np.int32)
        uniforms *= 2.0**-26
        yield uniforms


def _jump_ahead(state: np.ndarray, jumps: np.ndarray) -> np.ndarray:
    """Return one state per jump polynomial by XORing the future states its coefficients select."""
    sums, jump_bytes = [], blocked_transpose(jumps)
    for words, width in zip(
        _advance(state, 8 * _POLYNOMIAL_BYTES + 8), (_STATE_WORDS - 1, 1)
    ):
        lookup = np.zeros((256, len(words) - 8), np.uint32)
        for bit in range(8):
            np.bitwise_xor(
                lookup[: 1 << bit], words[bit : bit - 8], lookup[1 << bit : 2 << bit]
            )
        for start in range(0, width, _JUMP_BATCH_WORDS):
            acc = np.zeros(
                (len(jumps), min(_JUMP_BATCH_WORDS, width - start)), np.uint32
            )
            for offset, coeffs in zip(range(start, len(words), 8), jump_bytes):
                acc ^= lookup[:, offset : offset + acc.shape[1]].take(
                    coeffs, axis=0, mode="wrap"
                )
            sums.append(blocked_transpose(acc))
    return np.vstack(sums)


@cache
def _characteristic_polynomial() -> int:
    """Compute the characteristic polynomial by running Berlekamp-Massey on each word's low bit."""
    _, words = _advance(_init_state(1), 2 * _DEGREE)
    current = 1
    previous = 1
    degree = 0
    bit_history = 0
    for step, bit in enumerate((words[1:] & 1).tolist()):
        bit_history = bit_history << 1 | bit
        previous = previous << 1
        if (current & bit_history).bit_count() % 2:
            current ^= previous
            if 2 * degree <= step:
                previous = current ^ previous
                degree = step + 1 - degree
    return int(f"{current:0{degree + 1}b}"[::-1], 2)


def _multiply_polynomials(polynomials: np.ndarray, factor: int) -> np.ndarray:
    """Multiply each byte-encoded row by `factor` and reduce, applying Horner's rule bytewise."""
    multiples, carries = map(
        _byte_multiples, (factor, _multiply_by_x(1 << 8 * _POLYNOMIAL_BYTES - 1))
    )
    sums = np.zeros((len(polynomials), 2 * _POLYNOMIAL_BYTES), np.uint8)
    for offset in reversed(range(_POLYNOMIAL_BYTES)):
        window = sums[:, offset : offset + _POLYNOMIAL_BYTES]
        window ^= (
            multiples[polynomials[:, offset]]
            ^ carries[sums[:, offset + _POLYNOMIAL_BYTES]]
        )
    return sums[:, :_POLYNOMIAL_BYTES]


def _byte_multiples(polynomial: int) -> np.ndarray:
    """Build a lookup table of the reduced products with all 256 single-byte polynomials."""
    multiples = [0]
    for _ in range(8):
        multiples += [multiple ^ polynomial for multiple in multiples]
        polynomial = _multiply_by_x(polynomial)
    return np.stack([*map(_polynomial_to_bytes, multiples)])


def _multiply_by_x(polynomial: int) -> int:
    modulus = _characteristic_polynomial() << 8 * _POLYNOMIAL_BYTES - _DEGREE
    return min(polynomial << 1, polynomial << 1 ^ modulus)


def _polynomial_to_bytes(polynomial: int) -> np.ndarray:
    return np.frombuffer(polynomial.to_bytes(_POLYNOMIAL_BYTES, "little"), np.uint8)


def _polynomial_to_int(polynomial: np.ndarray) -> int:
    return int.from_bytes(polynomial.tobytes(), "little")
