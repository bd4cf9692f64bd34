"""Test FHIR entries, exported bundles and bundle delivery without network access."""

import gzip
import io
import json
import re
import urllib.error
import urllib.request
import uuid
from pathlib import Path

import pytest
from wardhouse.plans.fhir_push import push_export
from wardhouse.sources.bundle_files import iter_raw_entries
from wardhouse.sources.fhir_endpoint import FhirEndpoint

UUID_URN_PATTERN = re.compile(r"urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def read_bundles(export_dir):
    """Return the raw bytes of each bundle in an export."""
    part_files = [
        list(bundle_dir.glob("part-*"))
        for bundle_dir in Path(export_dir).glob("bundles/bundle_no=*")
    ]
    return [file.read_bytes() for (file,) in part_files]


def make_recording_transport(capture_dir, failures_by_id):
    """Create a mock transport that saves each request body and simulates failures by bundle ID."""

    def handle_request(method, url, headers, body, timeout):
        if method == "GET":
            return 200, b"{}"
        assert (url, headers["Content-Type"], timeout) == (
            "base",
            "application/fhir+json",
            600,
        )
        payload = body if isinstance(body, bytes) else b"".join(body)
        assert headers["Content-Length"] == str(len(payload))
        (capture_dir / uuid.uuid4().hex).write_bytes(payload)
        bundle = json.loads(payload)
        if isinstance(failures_by_id.get(bundle["id"]), Exception):
            raise failures_by_id[bundle["id"]]
        return failures_by_id.get(bundle["id"]) or (
            200,
            json.dumps({"entry": bundle["entry"]}).encode(),
        )

    capture_dir.mkdir()
    return handle_request


def push_to_mock_endpoint(
    spark, export_dir, capture_dir, failures_by_id=None, connections=4
):
    endpoint = FhirEndpoint(
        "base", make_recording_transport(capture_dir, failures_by_id or {})
    )
    return push_export(spark, export_dir, endpoint, connections)


def read_received_bodies(capture_dir):
    return sorted(file.read_bytes() for file in capture_dir.iterdir())


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 1000])
def test_entries_are_parsed_across_chunk_boundaries(chunk_bytes):
    entries = [{"a": 'é"]}', "entry": [1]}, 12.5e30, [], "🙂"]
    payload = json.dumps(
        {"total": 10.25, "entry": entries, "z": {}}, ensure_ascii=False
    ).encode()
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    assert list(map(json.loads, iter_raw_entries(chunks))) == entries
    for malformed_chunks in (chunks[:-1], [*chunks, b"{}"], [b"[]"]):
        with pytest.raises(ValueError):
            list(iter_raw_entries(malformed_chunks))


def test_polling_retries_on_errors_and_post_returns_receipt_for_http_error(monkeypatch):
    def make_http_error(status):
        return urllib.error.HTTPError(
            "http://host.invalid", status, "", {}, io.BytesIO(b"why")
        )

    errors = iter(
        [
            urllib.error.URLError("down"),
            make_http_error(503),
            make_http_error(200),
            make_http_error(422),
        ]
    )

    def mock_urlopen(request, timeout):
        raise next(errors)

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    endpoint = FhirEndpoint("http://host.invalid", polls=3, poll_pause=0)
    assert endpoint.becomes_ready()
    assert endpoint.post(b"{}", 2) == {
        "http_status": 422,
        "entries_processed": 0,
        "delivered": False,
        "error": "why",
    }
