"""Watch the landing area and load files as they arrive."""

from pyspark.sql.streaming import StreamingQuery

from martwright.sources.loader import OnError, RawLoader
from martwright.streaming.batches import MicroBatch, Runner


def start_landing_ingestion(
    loader: RawLoader,
    runner: Runner,
    on_error: OnError = OnError.SKIP_FILE,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new file of the loader's feed to its raw table exactly once.

    By default, a file with a bad record is rejected in full and logged without blocking others.
    Files already logged as processed are skipped, so no duplicates result from a replayed batch,
    a lost checkpoint, or an earlier `RawLoader.load` into the same table.

    Spark's file stream does not report hidden or empty files, so they are loaded at startup
    and with each batch.
    """
    landing, feed = loader.landing, loader.feed

    def load_batch(batch: MicroBatch) -> None:
        loader.load(on_error, files=batch.rows.union(landing.unannounced_files(feed)))

    loader.load(on_error, files=landing.unannounced_files(feed))
    return runner.start(landing.file_name_stream(feed, max_files_per_batch), load_batch)
