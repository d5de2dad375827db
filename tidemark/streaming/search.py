"""Bulk writing of JSON documents to a search index, with bounded retry and failure triage.

Documents carry ``index, doc_id, document``; ids come from the message
position, so a replayed micro-batch overwrites instead of duplicating. Each
Spark partition is one writer: it sends bulks of ``bulk_size`` documents
through a transport and reports one result row per document. Rejected
documents (queue full) are resent a bounded number of times; failures are then
triaged into dead letters or a job failure.
"""

from __future__ import annotations

import base64
import json
import random
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Failure kinds reported by the transports, named after the errors a search
# cluster client raises: queue rejection, socket timeout, and I/O errors.
QUEUE_REJECTED = "EsRejectedExecutionException"
SOCKET_TIMEOUT = "SocketTimeoutException"
IO_ERROR = "IOException"
RETRY_TIMEOUT_TEXT = "max retry timeout"

RESULT_SCHEMA = ("index string, doc_id string, partition int, offset bigint, attempts int, "
                 "status string, error_type string, message string")


class TableIndex:
    """Keeps the documents of each micro-batch as JSON lines, one folder per index, under the batch id.

    Takes the place of a search cluster: a ``foreachBatch`` sink written by Spark, so
    ``root`` may lie in any store that Spark reaches. A replayed batch overwrites its own.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, docs: DataFrame, batch_id: int) -> None:
        docs.select("index", "doc_id", "partition", "offset", "document").write.mode("overwrite") \
            .partitionBy("index").json(f"{self.root}/batch_id={batch_id}")

    def documents(self, spark: SparkSession) -> DataFrame:
        """All documents; a message that was indexed twice counts once."""
        schema = "doc_id string, partition int, offset bigint, document string, index string, batch_id bigint"
        return spark.read.schema(schema).json(self.root).dropDuplicates(["index", "doc_id"]).drop("batch_id")


class HttpBulkTransport:
    """Sends bulks to the ``_bulk`` endpoint of a search cluster over a list of hosts.

    Each bulk starts with a host chosen at random and goes on to the next if one cannot be
    reached. Credentials are options, never part of the code.
    """

    def __init__(self, hosts: list[str], user: str | None = None, password: str | None = None,
                 timeout_s: float = 30.0):
        self.hosts, self.timeout_s = hosts, timeout_s
        self.auth = None
        if user is not None:
            token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
            self.auth = f"Basic {token}"

    def send(self, docs: list[dict]) -> list[tuple[str | None, str | None]]:
        body = "".join(json.dumps({"index": {"_index": d["index"], "_id": d["doc_id"]}}) + "\n"
                       + d["document"] + "\n" for d in docs).encode("utf-8")
        last_error: tuple[str, str] = (IO_ERROR, "no host")
        for host in random.sample(self.hosts, len(self.hosts)):
            req = urllib.request.Request(f"{host.rstrip('/')}/_bulk", data=body, method="POST",
                                         headers={"Content-Type": "application/x-ndjson"})
            if self.auth:
                req.add_header("Authorization", self.auth)
            try:
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    items = json.loads(resp.read()).get("items", [])
            except urllib.error.HTTPError as err:
                if err.code == 429:
                    return [(QUEUE_REJECTED, str(err))] * len(docs)
                last_error = (IO_ERROR, str(err))
                continue
            except OSError as err:
                # urllib wraps a timeout while connecting in an error of its own.
                timeout = isinstance(getattr(err, "reason", err), TimeoutError)
                last_error = (SOCKET_TIMEOUT if timeout else IO_ERROR, str(err))
                continue
            out = []
            for item in items:
                err = next(iter(item.values())).get("error")
                if not err:
                    out.append((None, None))
                elif "rejected_execution" in str(err.get("type", "")):
                    out.append((QUEUE_REJECTED, str(err.get("reason"))))
                else:
                    out.append((str(err.get("type")), str(err.get("reason"))))
            return out
        return [last_error] * len(docs)


def _writer(transport, bulk_size: int, max_attempts: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[dict] = []

        def flush(docs: list[dict]) -> pd.DataFrame:
            results = []
            pending = [(d, 1) for d in docs]
            while pending:
                outcome = transport.send([d for d, _ in pending])
                retry = []
                for (d, attempt), (etype, msg) in zip(pending, outcome):
                    if etype == QUEUE_REJECTED and attempt < max_attempts:
                        retry.append((d, attempt + 1))
                        continue
                    results.append({"index": d["index"], "doc_id": d["doc_id"],
                                    "partition": d["partition"], "offset": d["offset"],
                                    "attempts": attempt, "status": "indexed" if etype is None else "failed",
                                    "error_type": etype, "message": msg})
                pending = retry
            return pd.DataFrame(results, columns=["index", "doc_id", "partition", "offset",
                                                  "attempts", "status", "error_type", "message"])

        for pdf in batches:
            for rec in pdf.to_dict("records"):
                buffer.append(rec)
                if len(buffer) >= bulk_size:
                    yield flush(buffer)
                    buffer = []
        if buffer:
            yield flush(buffer)
    return write


def write_documents(docs: DataFrame, transport, bulk_size: int = 40, writers: int | None = None,
                    max_attempts: int = 3) -> DataFrame:
    """Send ``docs`` (index, doc_id, partition, offset, document) in bulks; one result row each.

    ``writers`` sets the number of parallel writers (partitions); by default the
    input partitioning is kept. The returned DataFrame is lazy: writing happens
    when it is evaluated, once per evaluation.
    """
    cols = docs.select("index", "doc_id", "partition", "offset", "document")
    if writers:
        cols = cols.repartition(writers, "doc_id")
    return cols.mapInPandas(_writer(transport, bulk_size, max_attempts), RESULT_SCHEMA)


def triage(results: DataFrame) -> DataFrame:
    """Add ``action`` to per-document results: 'none' when indexed, else 'retry' for queue
    rejections, 'dead_letter' for socket timeouts and I/O errors mentioning the retry
    timeout, and 'fail' for anything else."""
    etype, msg = F.col("error_type"), F.coalesce(F.col("message"), F.lit(""))
    action = (F.when(F.col("status") == "indexed", F.lit("none"))
               .when(etype == QUEUE_REJECTED, F.lit("retry"))
               .when(etype == SOCKET_TIMEOUT, F.lit("dead_letter"))
               .when((etype == IO_ERROR) & F.lower(msg).contains(RETRY_TIMEOUT_TEXT), F.lit("dead_letter"))
               .otherwise(F.lit("fail")))
    return results.withColumn("action", action)


def position_doc_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A document id derived from the message position: ``<topic>-<partition>-<offset>``."""
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))


class IndexSink:
    """``foreachBatch`` sink: bulk-index each micro-batch, store dead letters, fail on the rest.

    After bounded retries, documents still rejected or timed out are written to
    ``dead_letter_dir`` under the batch id; any other failure fails the batch,
    so the stream stops and resumes from its checkpoint.
    """

    def __init__(self, transport, dead_letter_dir: str, bulk_size: int = 40,
                 writers: int | None = None, max_attempts: int = 3):
        self.transport, self.dead_letter_dir = transport, dead_letter_dir.rstrip("/")
        self.bulk_size, self.writers, self.max_attempts = bulk_size, writers, max_attempts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        results = triage(write_documents(batch, self.transport, self.bulk_size, self.writers,
                                         self.max_attempts))
        failed = results.filter(F.col("action") != "none")
        failed.write.mode("overwrite").parquet(f"{self.dead_letter_dir}/batch_id={batch_id}")
        stored = batch.sparkSession.read.parquet(f"{self.dead_letter_dir}/batch_id={batch_id}")
        fatal = stored.filter(F.col("action") == "fail").limit(1).collect()
        if fatal:
            raise RuntimeError(f"indexing failed: {fatal[0]['error_type']}: {fatal[0]['message']}")
