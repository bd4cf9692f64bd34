"""Send bundles to a FHIR endpoint from the executors."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.sources.bundle_files import BundleFile, iter_raw_entries
from wardhouse.workers import distribute_package, resolve_task_filesystem

FHIR_JSON = "application/fhir+json"
RECEIPT_SCHEMA = pa.schema(
    [
        ("bundle_no", pa.int64()),
        ("http_status", pa.int32()),
        ("entries_processed", pa.int64()),
        ("delivered", pa.bool_()),
        ("error", pa.string()),
    ]
)
_NETWORK_ERRORS = (OSError, http.client.HTTPException)
_CHUNK_BYTES = 1 << 20

Body = bytes | Iterable[bytes]
# Takes the method, URL, headers, body and timeout, and returns the response status and body.
Transport = Callable[
    [str, str, Mapping[str, str], Body | None, float], tuple[int, Body]
]


def http_transport(
    method: str, url: str, headers: Mapping[str, str], body: Body | None, timeout: float
) -> tuple[int, Body]:
    """Send an HTTP request and stream the response. Error statuses are returned, not raised."""
    request = urllib.request.Request(url, body, dict(headers), method=method)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error

    def iter_chunks() -> Iterator[bytes]:
        with response:
            while chunk := response.read(_CHUNK_BYTES):
                yield chunk

    return response.status, iter_chunks()


@dataclass(frozen=True)
class FhirEndpoint:
    """A FHIR server's base URL with its polling and timeout settings. Durations are in seconds."""

    base_url: str
    transport: Transport = http_transport
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    polls: int = 40
    poll_pause: float = 3.0
    poll_timeout: float = 10.0
    post_timeout: float = 600.0

    def becomes_ready(self) -> bool:
        """Poll ``/metadata`` and return whether it responds with 200 within ``polls`` attempts."""
        url = f"{self.base_url.rstrip('/')}/metadata"
        headers = {"Accept": FHIR_JSON, **self.headers}
        for attempt in range(self.polls):
            if attempt:
                time.sleep(self.poll_pause)
            if self._exchange("GET", url, headers, None, self.poll_timeout)[0] == 200:
                return True
        return False

    def post(self, body: Body, content_length: int) -> dict:
        """POST one bundle of ``content_length`` bytes and return the outcome as receipt fields."""
        headers = {
            "Accept": FHIR_JSON,
            "Content-Type": FHIR_JSON,
            "Content-Length": str(content_length),
        }
        status, response_body = self._exchange(
            "POST", self.base_url, {**headers, **self.headers}, body, self.post_timeout
        )
        delivered = status == 200
        entry_count = 0
        error = None
        # A truncated or malformed response must not trigger a task retry that resends the bundle.
        with suppress(ValueError, *_NETWORK_ERRORS):
            if delivered:
                entry_count = sum(1 for _ in iter_raw_entries(response_body))
            else:
                error = b"".join(response_body).decode(errors="replace")
        return {
            "http_status": status,
            "entries_processed": entry_count,
            "delivered": delivered,
            "error": error,
        }

    def _exchange(self, *request_args) -> tuple[int | None, Iterable[bytes]]:
        try:
            status, response_body = self.transport(*request_args)
        except _NETWORK_ERRORS as error:
            status, response_body = None, repr(error).encode()
        return status, (
            [response_body] if isinstance(response_body, bytes) else response_body
        )


def push_fhir_bundles(
    bundles_df: DataFrame, endpoint: FhirEndpoint, journal_uri: str
) -> DataFrame:
    """Send the bundles listed in ``bundle_no, folder`` rows and return one receipt per bundle.

    Each receipt is written to the journal folder as soon as the endpoint responds. Bundles the
    journal records as delivered are skipped, so recomputing the result does not resend them.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            receipts = [
                _send_bundle_idempotently(endpoint, journal_uri, **row)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(receipts, RECEIPT_SCHEMA)

    distribute_package(bundles_df.sparkSession)
    return bundles_df.select("bundle_no", "folder").mapInArrow(
        send_partition, from_arrow_schema(RECEIPT_SCHEMA)
    )


def read_journal(spark: SparkSession, journal_path: str) -> DataFrame:
    """Read the receipts in a journal, dropping any partially written by an interrupted job."""
    return spark.read.json(
        journal_path, from_arrow_schema(RECEIPT_SCHEMA), mode="DROPMALFORMED"
    )


def _send_bundle_idempotently(
    endpoint: FhirEndpoint, journal_uri: str, bundle_no: int, folder: str
) -> dict:
    filesystem, journal_path = resolve_task_filesystem(journal_uri)
    receipt_path = f"{journal_path}/{bundle_no}.json"
    with suppress(FileNotFoundError, ValueError), filesystem.open_input_stream(
        receipt_path
    ) as stream:
        if (receipt := json.loads(stream.readall()))["delivered"]:
            return receipt
    filesystem.create_dir(journal_path)
    bundle_file = BundleFile(folder)
    receipt = {"bundle_no": bundle_no, **endpoint.post(bundle_file, bundle_file.size)}
    with filesystem.open_output_stream(receipt_path) as stream:
        stream.write(json.dumps(receipt).encode())
    return receipt
