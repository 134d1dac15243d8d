"""Minimal finite-state acceptors for word lists, and their composition with a single-edit transducer."""

from collections.abc import Collection, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

# Besides these two states, the transducer has one state per letter, meaning that letter was just inserted.
_STATE_UNEDITED = None
_STATE_EDITED = ""


class MinimalAcceptor:
    """An acyclic automaton that may have several initial states. No two of its states accept the same words."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.is_final: list[bool] = []
        self._register: dict[tuple, int] = {}

    def state_for(self, words: Sequence[str]) -> int:
        """Get or create the state that accepts exactly ``words``, which must be sorted.

        States are built bottom-up, so a registered state with the same arcs and finality can be reused (Revuz, 1992).
        """
        by_letter = groupby(filter(None, words), itemgetter(0))
        arcs = {
            letter: self.state_for([word[1:] for word in group])
            for letter, group in by_letter
        }
        is_final = "" in words[:1]
        state = self._register.setdefault((is_final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.is_final.append(is_final)
        return state


def one_edit_pairs(
    acceptor: MinimalAcceptor, input_state: int, output_state: int
) -> Iterator[tuple[str, str]]:
    """Yield the word pairs accepted by composing ``input_state``, the single-edit transducer and ``output_state``.

    The second word of each pair has one letter inserted, or substituted with a greater one. All other edits are
    these pairs reversed. Composed states are expanded lazily, and dead states are memoized so each is visited once.
    """
    arcs = acceptor.arcs
    is_final = acceptor.is_final
    dead_states = set()

    def iter_suffix_pairs(
        left: int, edit_state: str | None, right: int
    ) -> Iterator[tuple[str, str]]:
        has_match = (
            edit_state is not _STATE_UNEDITED and is_final[left] and is_final[right]
        )
        if has_match:
            yield "", ""
        for in_label, out_label, next_edit_state in _transducer_arcs(
            edit_state, arcs[left], arcs[right]
        ):
            next_state = (
                arcs[left][in_label] if in_label else left,
                next_edit_state,
                arcs[right][out_label],
            )
            if next_state not in dead_states:
                for in_suffix, out_suffix in iter_suffix_pairs(*next_state):
                    has_match = True
                    yield in_label + in_suffix, out_label + out_suffix
        if not has_match:
            dead_states.add((left, edit_state, right))

    return iter_suffix_pairs(input_state, _STATE_UNEDITED, output_state)


def _transducer_arcs(
    edit_state: str | None, in_labels: Collection[str], out_labels: Collection[str]
) -> Iterator[tuple[str, str, str | None]]:
    """Yield the transducer's arcs as (input label, output label, next state). Insertions have an empty input label.

    A letter is never copied right after it was inserted, so doubling a letter has a single path, like any other edit.
    """
    for out_label in out_labels:
        if out_label in in_labels and out_label != edit_state:
            yield out_label, out_label, (
                _STATE_UNEDITED if edit_state is _STATE_UNEDITED else _STATE_EDITED
            )
        if edit_state is _STATE_UNEDITED:
            yield "", out_label, out_label
            yield from (
                (in_label, out_label, _STATE_EDITED)
                for in_label in in_labels
                if in_label < out_label
            )
