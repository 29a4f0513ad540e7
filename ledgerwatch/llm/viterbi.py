"""Subword segmentation of many words in a single Viterbi pass over their trie.

Iterating over sorted words is a depth-first traversal of their trie. The forward scores along the
current path are kept on a stack, so only the characters after the prefix shared with the previous word
need to be processed.

In a unigram model, a piece's score is its log-probability. A byte-pair encoding (BPE) model has merge
ranks, which are not additive. However, a segmentation matches the BPE output if and only if every pair
of adjacent pieces, encoded in isolation, yields the same two pieces. For BPE, a piece therefore scores 0
after a compatible piece and -inf after any other, so the only valid path is the BPE segmentation.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

_NEG_INF = float("-inf")
_UNKNOWN_PENALTY = 10
_MAX_CACHE_ENTRIES = 1_000_000


class _MemoCache(dict):
    """A dictionary that computes and caches each value on first access."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Segments words into the pieces in ``scores``. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], merges_pairs: bool) -> None:
        self._scores = scores
        self._merges_pairs = merges_pairs
        self._unknown_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._forget()

    def split_sorted(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best segmentation of each word, breaking ties by the longest final piece."""
        if self._remembered > _MAX_CACHE_ENTRIES:
            self._forget()
        # Each node on the path is (forward score, best final piece, transitions by next character).
        path = [(0.0, "", self._states[""][0])]
        prev_word = ""
        max_possible_score = 0.0 if self._merges_pairs else None
        for word in words:
            prefix_length = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            transitions = path[-1][2]
            for char in word[prefix_length:]:
                transitions, candidates = transitions[char]
                best_score, best_piece = _NEG_INF, char
                for offset, piece, transition_scores in candidates:
                    node = path[offset]
                    if (score := node[0] + transition_scores[node[1]]) > best_score:
                        best_score, best_piece = score, piece
                        if score == max_possible_score:
                            break
                path.append((best_score, best_piece, transitions))
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := path[end][1])
                end -= len(piece)
            pieces.reverse()
            yield pieces
            prev_word = word

    def _forget(self) -> None:
        self._remembered = 0
        self._states = _MemoCache(self._state)
        self._histories = _MemoCache(self._merge_history)
        self._scores_after = _MemoCache(
            lambda piece: _MemoCache(partial(self._score, piece))
        )

    def _state(
        self, context: str
    ) -> tuple[_MemoCache, list[tuple[int, str, _MemoCache]]]:
        """Build the state for text ending in ``context``: its transitions and the pieces that end there."""
        suffixes = [context[start:] for start in range(len(context))]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        return _MemoCache(partial(self._step, context)), [
            (-len(p), p, self._scores_after[p]) for p in pieces
        ]

    def _step(self, context: str, char: str) -> tuple[_MemoCache, list]:
        """Return the state after ``char``, keeping only the longest suffix that is a prefix of a piece."""
        self._remembered += 1
        context += char
        while len(context) > 1 and context not in self._beginnings:
            context = context[1:]
        return self._states[context]

    def _score(self, piece: str, prev_piece: str) -> float:
        self._remembered += 1
        if not self._merges_pairs:
            return self._scores.get(piece, self._unknown_score)
        is_fully_merged = self._histories[piece][-1][1] == piece
        return (
            0.0
            if is_fully_merged
            and (not prev_piece or self._stay_apart(prev_piece, piece))
            else _NEG_INF
        )

    def _merge_history(self, text: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step of running BPE on ``text``."""
        symbols, history = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, _NEG_INF)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NEG_INF)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == _NEG_INF:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE never merges across the two pieces' boundary. Ties go to the leftmost merge."""
        left_history = iter(self._histories[left])
        right_history = iter(self._histories[right])
        (left_score, _, left_last), (right_score, right_first, _) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_score = self._scores.get(left_last + right_first, _NEG_INF)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, right_first, _ = next(right_history)
            elif left_score > _NEG_INF:
                left_score, _, left_last = next(left_history)
            else:
                return True
