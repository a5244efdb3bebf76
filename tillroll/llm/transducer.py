"""A minimal acyclic finite-state transducer (FST) that maps words to sequences of token ids.

Each arc consumes a byte and emits the common output prefix of all words that pass through it. States that accept
the same suffixes with the same remaining outputs are merged, so words share suffixes as well as prefixes. See
Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", CIAA 2000.
"""

from array import array
from collections.abc import Iterable
from os.path import commonprefix

import numpy as np

from tillroll.llm.array_files import Arrays
from tillroll.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Label of the end-of-word arc, which emits any remaining token ids.
_END = 256
_LABELS = 257

Ids = tuple[int, ...]
Arc = tuple[int, Ids, int]


def build(entries: Iterable[tuple[bytes, Ids]]) -> Arrays:
    """Compile distinct words, given in ascending order, and their ids into flat arrays sorted by state and label."""
    states: dict[bytes, int] = {b"": 0}
    outputs: dict[Ids, int] = {(): 0}

    def register_state(arcs: list[Arc], n_emitted: int) -> int:
        signature = array("i")
        for label, ids, target in sorted(arcs):
            signature.extend(
                (label, outputs.setdefault(ids[n_emitted:], len(outputs)), target)
            )
        return states.setdefault(signature.tobytes(), len(states))

    def freeze_suffix(word: bytes, depth: int) -> None:
        """Freeze the states beyond ``depth``. No later word shares a longer prefix, so they cannot change."""
        while len(path) > depth + 1:
            arcs = path.pop()
            common_ids = (
                arcs[0][1]
                if len(arcs) == 1
                else commonprefix([ids for _, ids, _ in arcs])
            )
            path[-1].append(
                (word[len(path) - 1], common_ids, register_state(arcs, len(common_ids)))
            )

    path: list[list[Arc]] = [[]]
    prev_word = b""
    for word, ids in entries:
        if word <= prev_word:
            raise ValueError("words must be non-empty, distinct and in ascending order")
        freeze_suffix(prev_word, len(commonprefix([prev_word, word])))
        path += [[] for _ in range(len(word) + 1 - len(path))]
        path[-1].append((_END, ids, 0))
        prev_word = word
    freeze_suffix(prev_word, 0)
    start_state = register_state(path[0], 0)

    labels, arc_outputs, targets = (
        np.frombuffer(b"".join(states), np.intc).reshape(-1, 3).T
    )
    sources = np.repeat(
        np.arange(len(states)), [len(signature) // 12 for signature in states]
    )
    output_table = Ragged.of_lists(list(outputs))
    return {
        "start": np.array([start_state]),
        "arcs": np.append(sources * _LABELS + labels, len(states) * _LABELS),
        "targets": targets,
        "emits": arc_outputs,
        "output_ids": output_table.values,
        "output_offsets": output_table.offsets,
    }


def look_up(transducer: Arrays, words: Ragged) -> tuple[np.ndarray, Ragged]:
    """Look up all words in one vectorized traversal. Return a mask of the accepted words, and their token ids."""
    labels = np.insert(words.values.astype(np.int16), words.offsets[1:], _END)
    starts = words.starts + np.arange(len(words))
    emitted = np.full(len(labels), -1, np.int32)
    positions = starts
    states = np.full(len(words), transducer["start"][0])
    while len(positions):
        arc_keys = states.astype(np.int64) * _LABELS + labels[positions]
        arcs = np.searchsorted(transducer["arcs"], arc_keys)
        has_arc = transducer["arcs"][arcs] == arc_keys
        positions = positions[has_arc]
        arcs = arcs[has_arc]
        emitted[positions] = transducer["emits"][arcs]
        has_next = labels[positions] != _END
        positions = positions[has_next] + 1
        states = transducer["targets"][arcs[has_next]]

    accepted = emitted[starts + words.lengths] >= 0
    n_arcs = words.lengths[accepted] + 1
    outputs = Ragged(transducer["output_ids"], transducer["output_offsets"])
    return accepted, outputs.take(
        emitted[concat_ranges(starts[accepted], n_arcs)]
    ).joined(lengths_to_offsets(n_arcs))
