"""Pre-labelling rows with a chat language model, one call per row.

``llm_judge`` runs the calls in ``mapInPandas`` tasks: each task builds one
client from the factory and calls it row by row, so concurrency is set by the
number of partitions. A failing call becomes a fallback for that row only;
it never fails the task. Model output must be written (or checkpointed)
before any second action on it, otherwise Spark's lazy re-evaluation would
call the model again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlab.functions.judging import (ASSESSMENT_JSON_SCHEMA, SYSTEM_PROMPT, USER_PREFIX,
                                        parse_assessment)
from claimlab.session import ship_package

CALL_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("completion_tokens", T.IntegerType()),
])


class Reply(NamedTuple):
    """What a client may return instead of the bare reply text, to have its token counts logged."""

    text: str
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


def _calls(make_client: Callable[[], object], keep: Sequence[str], temperature: float,
           max_tokens: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for batch in batches:
            rows = []
            for doc_id, body in zip(batch["doc_id"], batch["text"]):
                start = time.monotonic()
                try:
                    if body is None:
                        raise ValueError("no text")
                    if client is None:
                        client = make_client()
                    user = USER_PREFIX + "\n" + body
                    reply = client.complete(system=SYSTEM_PROMPT, user=user,
                                            schema=ASSESSMENT_JSON_SCHEMA,
                                            temperature=temperature, max_tokens=max_tokens)
                    reply = reply if isinstance(reply, Reply) else Reply(reply)
                    result, tokens = ("ok", reply.text, None), reply[1:]
                except Exception as exc:
                    result, tokens = ("error", None, str(exc)), (None, None)
                rows.append((doc_id, *result, int((time.monotonic() - start) * 1000), *tokens))
            out = pd.DataFrame(rows, columns=CALL_SCHEMA.names)
            out = out.astype({"prompt_tokens": "Int32", "completion_tokens": "Int32"})
            for i, name in enumerate(keep):
                out.insert(i, name, batch[name].to_numpy())
            yield out
    return run


def call_model(df: DataFrame, make_client: Callable[[], object], key: str = "doc_id",
               text: str = "text", temperature: float = 0.0, max_tokens: int = 256,
               partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Raw call results as in ``CALL_SCHEMA``, one per input row, after the columns named in ``keep``.

    A null text is not sent; its call fails with 'no text'.
    """
    ship_package(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    src = df.select(*keep, F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).repartition(n, "doc_id")
    schema = T.StructType([src.schema[c] for c in keep] + CALL_SCHEMA.fields)
    return src.mapInPandas(_calls(make_client, keep, temperature, max_tokens), schema)


def llm_judge(df: DataFrame, make_client: Callable[[], object], key: str = "doc_id",
              text: str = "text", temperature: float = 0.0, max_tokens: int = 256,
              partitions: int | None = None) -> DataFrame:
    """Call the model for every row and add the validated assessment fields."""
    calls = call_model(df, make_client, key, text, temperature, max_tokens, partitions)
    return calls.select("*", parse_assessment("response", "status", "error").alias("a")) \
                .select("doc_id", "status", "response", "error", "latency_ms", "a.*")


class KeywordJudge:
    """Offline stand-in for a chat model: answers in the reply schema by spotting
    a few green-technology phrases. It lets the judging job run end to end
    without a model server; it says nothing about a real model's quality."""

    GREEN_TERMS = ("solar", "photovoltaic", "wind turbine", "battery", "fuel cell", "hydrogen",
                   "energy storage", "carbon", "emission", "recycl", "heat pump", "insulation",
                   "electric vehicle", "renewable", "biomass", "geothermal", "co2", "co₂")

    def complete(self, system: str, user: str, schema: dict, temperature: float,
                 max_tokens: int) -> str:
        text = user.split("\n", 1)[1] if "\n" in user else ""
        low = text.lower()
        hits = [t for t in self.GREEN_TERMS if t in low]
        if not text.strip():
            raise ValueError("empty claim text")
        conf = "high" if len(hits) >= 2 else ("medium" if hits else "low")
        why = (f'The claim recites "{hits[0]}", which points to green technology.' if hits
               else "The claim recites no phrase that points to green technology.")
        return json.dumps({"llm_green_suggested": int(bool(hits)), "llm_confidence": conf,
                           "llm_rationale": why})


class PhraseJudge:
    """Offline stand-in whose every reply follows from a plain rule, for checking calls, validation and fallbacks.

    It suggests 1 if it finds any of its phrases and names them, with more
    confidence the more it finds. Above two it answers 'certain', which the
    reply schema forbids, and it refuses texts over 20,000 characters. Its
    token counts are the lengths of the text and the rationale.
    """

    PHRASES = ("solar", "battery", "hydrogen", "heat pump", "fuel cell")
    LONGEST_TEXT = 20_000

    def complete(self, system: str, user: str, schema: dict, temperature: float, max_tokens: int) -> Reply:
        text = user[len(USER_PREFIX) + 1:]
        if len(text) > self.LONGEST_TEXT:
            raise ValueError("text too long")
        lowered = text.encode("utf-8").lower()
        found = [p for p in self.PHRASES if p.encode() in lowered]
        confidence = ("low", "medium", "high", "certain")[min(len(found), 3)]
        rationale = ", ".join(found) or "none"
        return Reply(json.dumps({"llm_green_suggested": int(bool(found)), "llm_confidence": confidence,
                                 "llm_rationale": rationale}), len(text), len(rationale))


class OpenAICompatibleClient:
    """Adapter for an OpenAI-compatible chat endpoint, with a timeout per call.

    Uses only the standard library. Not exercised by the test suite.
    """

    def __init__(self, base_url: str, model: str, api_key: str = "EMPTY", timeout: float = 60.0):
        self.base_url, self.model, self.api_key, self.timeout = base_url.rstrip("/"), model, api_key, timeout

    def complete(self, system: str, user: str, schema: dict, temperature: float, max_tokens: int) -> Reply:
        import urllib.request

        body = {"model": self.model, "temperature": temperature, "max_tokens": max_tokens,
                "messages": [{"role": "system", "content": system}, {"role": "user", "content": user}],
                "response_format": {"type": "json_schema",
                                    "json_schema": {"name": schema.get("title", "reply"), "schema": schema}}}
        req = urllib.request.Request(f"{self.base_url}/chat/completions", data=json.dumps(body).encode(),
                                     headers={"Content-Type": "application/json",
                                              "Authorization": f"Bearer {self.api_key}"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            payload = json.loads(resp.read().decode("utf-8"))
        usage = payload.get("usage") or {}
        return Reply(payload["choices"][0]["message"]["content"], usage.get("prompt_tokens"), usage.get("completion_tokens"))
