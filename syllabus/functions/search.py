"""Searching a column of texts for many terms at once, column-wise with numpy."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Python code of this module runs inside executors; ship it with the task
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _heads(term: bytes) -> tuple[np.uint16, np.uint16]:
    """Smallest and largest number that the first two bytes of a text starting with ``term`` can make."""
    return tuple(np.uint16(int.from_bytes(term[:2].ljust(2, fill), "big")) for fill in (b"\x00", b"\xff"))


def texts_with_terms(texts: pa.Array, terms: Sequence[bytes]) -> Iterator[np.ndarray]:
    """For each term, the positions of the texts that contain it, in ascending order.

    The texts are looked at once, for places where two bytes stand that some term begins
    with. Each term is then compared at its own places only. A null text contains nothing.
    """
    known = np.flatnonzero(texts.is_valid())
    texts = texts.cast(pa.large_binary())
    starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]
    size = len(data)
    data = np.pad(data, (0, max(map(len, terms), default=0) + 1))

    begins = np.zeros(1 << 16, bool)
    for low, high in map(_heads, filter(None, terms)):
        begins[low : int(high) + 1] = True
    heads = data[:size].astype(np.uint16) << 8 | data[1 : size + 1]
    places = np.flatnonzero(begins[heads])
    places = places[np.argsort(heads[places], kind="stable")]
    heads = heads[places]
    for term in terms:
        if not term:
            yield known
            continue
        low, high = _heads(term)
        found = places[np.searchsorted(heads, low) : np.searchsorted(heads, high, "right")]
        for i, byte in enumerate(term[1:], 1):
            found = found[data[found + i] == byte]
        text = np.searchsorted(starts, found, "right") - 1
        yield np.unique(text[found + len(term) <= starts[text + 1]])


def count_terms_by_group(names: Sequence[str], terms: Sequence[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over the columns (group, text).

    For each batch it returns how many texts of each group contain each term, as (group,
    name of the term, count), and with a null name how many texts each group has.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([None, *names], pa.string())
        for batch in batches:
            groups = batch.column(0).dictionary_encode("encode")
            members, width = groups.indices.to_numpy(), len(groups.dictionary)
            found = texts_with_terms(batch.column(1), terms)
            counts = np.array([np.bincount(members[texts], minlength=width) for texts in (slice(None), *found)])
            term, group = counts.nonzero()
            columns = [groups.dictionary.take(pa.array(group)), labels.take(pa.array(term)), pa.array(counts[term, group])]
            yield pa.RecordBatch.from_arrays(columns, ["group", "name", "count"])

    return count
