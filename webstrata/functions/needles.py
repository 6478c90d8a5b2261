"""Search texts for thousands of literal substrings ("needles") at once.

Spark has no multi-pattern search: the cost of one ``contains`` per needle, or of one large regular expression,
grows with the needle count. An Aho-Corasick automaton scans each text once, regardless of that count.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Serialize this module's code with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_needles(
    texts: Column | str, needles: pa.Table, fields: Sequence[str]
) -> Column:
    """Return the rows of ``needles`` that occur in ``texts``, once each, as an array of structs of ``fields``.

    ``texts`` is an array of (scope, text) structs. ``needles`` has the columns ``scope`` and
    ``needle``; each needle is matched only against texts with the same scope.
    """
    scoped_needles = list(
        zip(needles["scope"].to_pylist(), needles["needle"].to_pylist())
    )
    results = pa.StructArray.from_arrays(
        [needles[name].combine_chunks() for name in fields], list(fields)
    )

    @F.arrow_udf(from_arrow_type(pa.list_(results.type)))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = _build_automata(scoped_needles)
        for batch in batches:
            matches = pa.array(_search_batch(batch, automata), pa.list_(pa.int32()))
            yield pa.ListArray.from_arrays(
                matches.offsets, results.take(matches.values)
            )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return search.asNondeterministic()(texts)


def _build_automata(
    scoped_needles: list[tuple[str, str]],
) -> dict[str, ahocorasick.Automaton]:
    automata = defaultdict(ahocorasick.Automaton)
    for index, (scope, needle) in enumerate(scoped_needles):
        automata[scope].add_word(needle, (*automata[scope].get(needle, ()), index))
    for automaton in automata.values():
        automaton.make_automaton()
    return dict(automata)


def _search_batch(
    batch: pa.ListArray, automata: dict[str, ahocorasick.Automaton]
) -> list[list[int]]:
    """Return the sorted indices of the matching needles for each row in the batch."""
    matches = [set() for _ in range(len(batch))]
    scopes, texts = (
        column.to_numpy(zero_copy_only=False) for column in batch.flatten().flatten()
    )
    for row_index, scope, text in zip(
        batch.value_parent_indices().to_numpy().tolist(), scopes, texts
    ):
        if text and scope in automata:
            for _, needle_indices in automata[scope].iter(text):
                matches[row_index].update(needle_indices)
    return [sorted(needle_indices) for needle_indices in matches]
