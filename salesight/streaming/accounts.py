"""Continuous account creation from a stream of account requests.

Same exactly-once scheme as the record feed: a ledger of request ids keeps redelivered
requests out, however late, and every micro-batch overwrites its own batch folder, so a
replay after a restart never adds an account twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.accounts import new_account_rows, request_outcomes
from .feed import _start, batch_writer

def start_account_requests(requests_stream: DataFrame, outcomes_path: str, accounts_path: str,
                           checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write each request's outcome to ``outcomes_path`` and accepted requests,
    as non-administrator accounts rows, to ``accounts_path``."""
    writer = batch_writer({
        "outcomes": (outcomes_path, lambda b: request_outcomes(b).select("request_id", "login", "accepted")),
        "accounts": (accounts_path, lambda b: new_account_rows(request_outcomes(b)).select(
            "login", "token", F.col("is_admin").cast("boolean"))),
    }, checkpoint, ("request_id", "requested_at"))
    return _start(requests_stream, writer, checkpoint, "account_requests", available_now)
