"""Reading written FHIR bundles inside tasks, a little at a time, since one can be of any size."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.workers import distribute_package, resolve_task_filesystem

_CHUNK_BYTES = 1 << 20
_ENTRY_SCHEMA = pa.schema(
    {"bundle_no": pa.int64(), "entry": pa.string(), "error": pa.string()}
)
_NON_WHITESPACE_PATTERN = re.compile(r"[^ \t\r\n]")


class BundleFile:
    """The one document in a bundle's folder. Iterating over it gives its bytes in chunks.

    A compressed file is unpacked on the way.
    """

    def __init__(self, folder_uri: str):
        self._files, folder = resolve_task_filesystem(folder_uri)
        listing = self._files.get_file_info(pyarrow.fs.FileSelector(folder))
        documents = [
            file for file in listing if not file.base_name.startswith((".", "_"))
        ]
        if len(documents) != 1:
            raise FileNotFoundError(
                f"{folder} holds {len(documents)} documents instead of one."
            )
        (self._file,) = documents

    @property
    def size(self) -> int:
        """The length of the document in bytes. For a compressed file, that takes a pass over it."""
        return sum(map(len, self)) if self._file.extension == "gz" else self._file.size

    def __iter__(self) -> Iterator[bytes]:
        with self._files.open_input_stream(self._file.path) as document:
            while chunk := document.read(_CHUNK_BYTES):
                yield chunk


def read_entries(bundles: DataFrame) -> DataFrame:
    """``bundle_no, entry, error`` with the JSON of each entry, given ``bundle_no, folder`` rows.

    A bundle that cannot be read to its end also gets one row with the ``error``.
    """

    def rows_of(bundle_no: int, folder: str) -> Iterator[dict]:
        try:
            for entry in iter_raw_entries(BundleFile(folder)):
                yield {"bundle_no": bundle_no, "entry": entry}
        except (OSError, ValueError) as error:
            yield {"bundle_no": bundle_no, "error": str(error)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for one in batch.to_pylist()
            for row in rows_of(**one)
        )
        while portion := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(portion, _ENTRY_SCHEMA)

    distribute_package(bundles.sparkSession)
    return bundles.select("bundle_no", "folder").mapInArrow(
        read, from_arrow_schema(_ENTRY_SCHEMA)
    )


def iter_raw_entries(chunks: Iterable[bytes]) -> Iterator[str]:
    """The text of each item in a JSON object's ``entry`` list. Other input raises a ValueError."""
    return (text for _, text in _entries(chunks))


def iter_parsed_entries(chunks: Iterable[bytes]) -> Iterator[Any]:
    """The items of `entry_texts`, decoded."""
    return (value for value, _ in _entries(chunks))


def _entries(chunks: Iterable[bytes]) -> Iterator[tuple[Any, str]]:
    document = _JsonStreamReader(chunks)
    for _ in document.items("{}"):
        key, _ = document.value()
        document.expect(":")
        if key == "entry":
            yield from (document.value() for _ in document.items("[]"))
        else:
            document.value()
    document.expect("")


class _JsonStreamReader:
    """A place in JSON text that arrives in chunks. Whole values are left to the `json` module."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = codecs.iterdecode(chunks, "utf-8-sig")
        self._decoder = json.JSONDecoder()
        self._text, self._at = "", 0

    def items(self, brackets: str) -> Iterator[None]:
        """Step through an object or a list, pausing before each item."""
        self.expect(brackets[0])
        if self._peek() != brackets[1]:
            yield
        while self._peek() == ",":
            self._at += 1
            yield
        self.expect(brackets[1])

    def expect(self, sign: str) -> None:
        if self._peek() != sign:
            raise ValueError(
                f"Expected {sign or 'the end'}, but found {self._peek() or 'the end'}"
            )
        self._at += len(sign)

    def value(self) -> tuple[Any, str]:
        """The next value, decoded and as it is written."""
        self._peek()
        while True:
            try:
                decoded, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError:
                if self._read_on():
                    continue
                raise
            # A number at the end of a chunk may go on in the next.
            if self._text[end : end + 1] not in ".eE" or not self._read_on():
                start, self._at = self._at, end
                return decoded, self._text[start:end]

    def _peek(self) -> str:
        while not (sign := _NON_WHITESPACE_PATTERN.search(self._text, self._at)):
            if not self._read_on():
                return ""
        self._at = sign.start()
        return sign[0]

    def _read_on(self) -> bool:
        if chunk := next(self._chunks, ""):
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
