"""Fetch current answers for many sites in parallel on executors.

Targets are spread over partitions; each partition opens its own transport and
asks for its sites with a small thread pool, so concurrency per executor stays
bounded.  Every target gives exactly one raw row: the answer, or the failure
(HTTP status and error text, or a transport error with NULL status).  The access
key is sent in the URL but never written to a row, even where an answer or an error
quotes the address.

Fetching has side effects: write the raw rows once (land them) and work from
the landed copy, so task retries and later actions do not ask again.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.shipping import ship_aerolake

WEATHER_URL = "https://api.openweathermap.org/data/2.5/weather"
POLLUTION_URL = "https://api.openweathermap.org/data/2.5/air_pollution"
SERVICES = {"weather": WEATHER_URL, "pollution": POLLUTION_URL}

Answer = tuple[int | None, str | None, str | None]


class UrlTransport:
    """GET {base}?lat=..&lon=..&lang=fr&appid=KEY with a timeout."""

    def __init__(self, base_url: str, api_key: str, timeout: float = 10.0, lang: str = "fr"):
        self.base_url, self.api_key, self.timeout, self.lang = base_url, api_key, timeout, lang

    def __call__(self, target: dict) -> Answer:
        query = urllib.parse.urlencode({"lat": target["lat"], "lon": target["lon"], "lang": self.lang,
                                        "appid": self.api_key})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp else None
            return e.code, body, f"HTTP {e.code} {e.reason}"
        except Exception as e:  # transport failures become rows, never job failures
            return None, None, f"{type(e).__name__}: {e}"


def without_key(answer: Answer, key: str) -> Answer:
    """The answer with stars in place of the access key, as it is or encoded for an address."""
    status, *texts = answer
    for secret in {key, urllib.parse.quote_plus(key)} - {""}:
        texts = [t.replace(secret, "***") if t else t for t in texts]
    return status, *texts


def fetch_answers(targets: DataFrame, run_id: int, attempt: int,
                  transport_factory: Callable[[], Callable[[dict], Answer]],
                  partitions: int | None = None, threads: int = 8, api_key: str = "") -> DataFrame:
    """One raw answer row per target (columns location_id, lat, lon; extra columns go to the transport).

    `api_key` is taken out of whatever comes back.
    """
    spark = targets.sparkSession
    ship_aerolake(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    cols = targets.columns

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                records = pdf[cols].to_dict("records")
                answers = [without_key(a, api_key) for a in pool.map(transport, records)]
                now = [dt.datetime.now(dt.timezone.utc) for _ in records]
                yield pd.DataFrame({
                    "run_id": [run_id] * len(records),
                    "attempt": [attempt] * len(records),
                    "location_id": [r["location_id"] for r in records],
                    "request_lat": [r["lat"] for r in records],
                    "request_lon": [r["lon"] for r in records],
                    "fetched_at": pd.to_datetime(now, utc=True),
                    "status": pd.array([a[0] for a in answers], dtype="Int32"),
                    "body": [a[1] for a in answers],
                    "error": [a[2] for a in answers],
                })

    return targets.repartition(n).mapInPandas(fetch, schemas.RAW_DDL).select(*schemas.RAW_COLUMNS)


def next_run_id(poll_runs: DataFrame) -> int:
    """A run id after every recorded run (one number to the driver)."""
    return int((poll_runs.agg(F.max("run_id")).first()[0] or 0) + 1)
