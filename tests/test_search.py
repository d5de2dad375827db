import io
import json
import urllib.error
import urllib.request
from tidemark.streaming import search


class FlakyTransport:
    """Rejects every document on its first attempt and takes it on the second (made up for the test)."""

    def __init__(self):
        self.seen = set()

    def send(self, docs):
        answers = [(None, None) if d["doc_id"] in self.seen else (search.QUEUE_REJECTED, "queue full") for d in docs]
        self.seen.update(d["doc_id"] for d in docs)
        return answers


def test_triage_rules(spark):
    rows = [("a", "indexed", None, None), ("b", "failed", search.QUEUE_REJECTED, "queue"),
            ("c", "failed", search.SOCKET_TIMEOUT, "t"), ("d", "failed", search.IO_ERROR, "x max retry timeout y"),
            ("e", "failed", search.IO_ERROR, "reset"), ("f", "failed", "mapper_parsing_exception", "bad")]
    df = spark.createDataFrame(rows, "doc_id string, status string, error_type string, message string")
    got = {r.doc_id: r.action for r in search.triage(df).collect()}
    assert got == {"a": "none", "b": "retry", "c": "dead_letter", "d": "dead_letter", "e": "fail", "f": "fail"}


def test_http_answers(monkeypatch):
    # Made up for the test: what a cluster and the network may answer.
    answers = {
        search.SOCKET_TIMEOUT: urllib.error.URLError(TimeoutError("timed out")),
        search.IO_ERROR: urllib.error.URLError(ConnectionRefusedError("refused")),
        search.QUEUE_REJECTED: urllib.error.HTTPError("http://a/_bulk", 429, "Too Many Requests", None, None),
    }
    transport = search.HttpBulkTransport(["http://a", "http://b"])
    doc = {"index": "i", "doc_id": "1", "document": "{}"}
    for kind, answer in answers.items():
        def urlopen(request, timeout, answer=answer):
            raise answer
        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        assert transport.send([doc])[0][0] == kind
    body = b'{"items": [{"index": {}}, {"index": {"error": {"type": "es_rejected_execution_exception", "reason": "full"}}}]}'
    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: io.BytesIO(body))
    assert transport.send([doc, doc]) == [(None, None), (search.QUEUE_REJECTED, "full")]
