"""Streaming Viterbi: split a character stream into pieces without holding the whole lattice in memory.

Each character boundary has one best path, which ends in a piece and has a backpointer to the boundary where
that piece starts. Only boundaries where an incomplete piece could start stay active, so the window is bounded
by the maximum piece length. Whenever all active paths converge at one boundary, the pieces before it are
final; they are emitted and dropped from the buffer.

In a unigram model, the best path has the highest total score. A BPE model's scores only rank its merges, so
their sum is meaningless. A sequence is the BPE encoding of its text if and only if every adjacent pair of
pieces is the encoding of that pair's text (Berglund and van der Merwe, 2023), so the best path is the unique
one made up entirely of such pairs.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from math import inf
from sys import intern

UNKNOWN_PENALTY = 10.0
REMEMBERED_ANSWERS = 1 << 20


class _MemoCache(dict):
    """Memoizes a function. All caches sharing an ``insertion_log`` are cleared when it reaches the size limit."""

    __slots__ = ("_function", "_ledger")

    def __init__(self, insertion_log: list, function: Callable):
        self._function = function
        self._ledger = insertion_log

    def __missing__(self, key: str):
        if len(self._ledger) >= REMEMBERED_ANSWERS:
            while self._ledger:
                self._ledger.pop().clear()
        self._ledger.append(self)
        return self.setdefault(key, self._function(key))


class StreamingViterbi:
    """Splits normalized text into the pieces in ``scores``. Out-of-vocabulary characters are emitted individually."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores, self._is_bpe = scores, is_bpe
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }

        self._remembered = memoize = partial(_MemoCache, [])
        self._states, self._history = memoize(self._state), memoize(self._merges)
        self._may_follow = memoize(
            lambda piece: memoize(partial(self._stay_apart, right=piece))
        )

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        # Per boundary since the last emit: the best path's last piece (its length is the backpointer) and total score.
        last_pieces, totals = [""], [0.0]
        (transitions, _, _), is_bpe, max_piece_length = (
            self._states[""],
            self._is_bpe,
            self._longest,
        )
        for character in characters:
            transitions, window, candidates = transitions[character]
            if is_bpe:
                for piece, start, may_follow in candidates:
                    if may_follow[last_pieces[start]]:
                        break
            else:
                path_scores = [
                    totals[start] + self._scores.get(suffix, self._unknown_score)
                    for suffix, start, _ in candidates
                ]
                totals.append(max(path_scores))
                piece = candidates[path_scores.index(totals[-1])][0]
            last_pieces.append(piece)

            if len(last_pieces) % max_piece_length == 0:
                convergence_point = _find_convergence_point(last_pieces, window)
                yield from _backtrack(last_pieces, convergence_point)
                del last_pieces[:convergence_point], totals[:convergence_point]
        yield from _backtrack(last_pieces, len(last_pieces) - 1)

    def _state(self, text: str) -> tuple[_MemoCache, int, list]:
        """Return the state after ``text``: transitions by next character, active boundary count and pieces ending here.

        Each piece includes its start offset relative to the end and a lookup of the pieces it may follow.
        """
        if len(text) > 1 and text not in self._beginnings:
            return self._states[text[1:]]
        suffixes = (intern(text[start:]) for start in range(len(text)))
        candidates = [
            (s, -len(s), self._may_follow[s])
            for s in suffixes
            if s in self._scores or len(s) == 1
        ]
        return (
            self._remembered(lambda character: self._states[text + character]),
            len(text) + 1,
            candidates,
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two pieces.

        Replays both pieces' merges in the order BPE would apply them. The symbol pair spanning the boundary
        must never outrank the next of those merges. Ties go to the leftmost pair.
        """
        left_merges = self._history[left]
        right_merges = self._history[right]
        if right_merges[-1][1] != right:
            return False
        left_step = right_step = 0
        while left:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_merges[left_step],
                right_merges[right_step],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_step += 1
            elif left_score > -inf:
                left_step += 1
            else:
                break
        return True

    def _merges(self, text: str) -> list[tuple[float, str, str]]:
        """Merge ``text`` best pair first, returning (next merge score, first symbol, last symbol) for each step."""
        symbols, steps = list(text) or [""], []
        while True:
            pair_scores = [
                self._scores.get(first + second, -inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            steps.append(
                (best_score := max(pair_scores, default=-inf), symbols[0], symbols[-1])
            )
            if best_score == -inf:
                return steps
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _find_convergence_point(last_pieces: list[str], window: int) -> int:
    """Return the latest boundary shared by all paths to the last ``window`` boundaries."""
    heads = set(range(len(last_pieces) - window, len(last_pieces)))
    while len(heads) > 1:
        heads.remove(head := max(heads))
        heads.add(head - len(last_pieces[head]))
    return heads.pop()


def _backtrack(last_pieces: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(last_pieces[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]
