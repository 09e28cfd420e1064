"""Accounts of report users: request outcomes, removals and login hygiene.

Logins compare exactly (case, blanks and Unicode significant) unless a view says
otherwise. No credential is ever compared with anything but its own repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LOGIN_MAX_CHARS


def request_outcomes(requests: DataFrame) -> DataFrame:
    """request_id, login, token, accepted for each account request.

    Accepted iff the credential was typed the same twice (both non-NULL, equal
    exactly) and the login fits the column (at most 255 characters). Logins are
    not checked for uniqueness; a NULL or empty login is accepted as it is.
    """
    accepted = (F.col("token").isNotNull() & F.col("token_repeat").isNotNull()
                & (F.col("token") == F.col("token_repeat"))
                & (F.col("login").isNull() | (F.length("login") <= LOGIN_MAX_CHARS)))
    return requests.select("request_id", "login", "token",
                           F.coalesce(accepted, F.lit(False)).alias("accepted"))


def new_account_rows(outcomes: DataFrame, *more: str) -> DataFrame:
    """Accepted requests as accounts rows, never with administrator rights; with the columns ``more``."""
    return outcomes.where(F.col("accepted")).select(
        "login", "token", F.lit(False).alias("is_admin"), *more)


def remaining_accounts(accounts: DataFrame, removals: DataFrame) -> DataFrame:
    """Accounts without any row whose login was requested for removal.

    A left anti-join keeps NULL-login rows (NULL never matches) and removes every
    copy of a requested login; the table's column order is kept.
    """
    requested = removals.where(F.col("login").isNotNull()).select("login").distinct()
    return accounts.join(requested, "login", "left_anti").select(*accounts.columns)


def accounts_after(accounts: DataFrame, requests: DataFrame, removals: DataFrame) -> DataFrame:
    """Accounts once all additions and removals took effect in the order of their times.

    A removal deletes the accounts that its login has at that moment; at equal times the
    addition comes first. So an account stays if it was added after its login's last removal.
    """
    times = requests.select("request_id", "requested_at")
    added = new_account_rows(request_outcomes(requests).join(times, "request_id").select("request_id", "requested_at",
                                                                                        "login", "token", "accepted"), "requested_at")
    held = accounts.select("login", "token", "is_admin", F.lit(None).cast("timestamp").alias("requested_at"))
    last = removals.where(F.col("login").isNotNull()).groupBy("login").agg(F.max("requested_at").alias("removed_at"))
    stays = F.col("removed_at").isNull() | F.coalesce(F.col("requested_at") > F.col("removed_at"), F.lit(False))
    return held.unionByName(added).join(last, "login", "left").where(stays).select("login", "token", "is_admin")


def accounts_except_login(accounts: DataFrame, login: str) -> DataFrame:
    """Rows whose login is non-NULL and differs from ``login`` exactly."""
    return accounts.where(F.col("login") != F.lit(login))


def existing_login_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each request, how many accounts rows carry exactly its login.

    Accounts are counted per login first, so the join sees one row per login.
    """
    per_login = (accounts.where(F.col("login").isNotNull())
                 .groupBy("login").agg(F.count(F.lit(1)).alias("match_count")))
    return (requests.select("request_id", "login")
            .join(per_login, "login", "left")
            .select("request_id", "login",
                    F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint").alias("match_count")))


def duplicate_logins(accounts: DataFrame) -> DataFrame:
    """Logins on more than one row, with how many of those rows are admins."""
    return (accounts.where(F.col("login").isNotNull())
            .groupBy("login")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("is_admin") == F.lit(True), 1)).alias("admin_rows"))
            .where(F.col("row_count") >= 2))


def normalized_login(login: str = "login"):
    """Login without surrounding spaces and tabs, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(F.col(login), r"^[ \t]+|[ \t]+$", ""))


def login_case_collisions(accounts: DataFrame) -> DataFrame:
    """Normalised logins reached from at least two distinct exact logins."""
    per_text = (accounts.where(F.col("login").isNotNull())
                .groupBy(normalized_login().alias("normalized_login"), "login")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_text.groupBy("normalized_login")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
            .where(F.col("variants") >= 2))


ACCOUNTS_EXCEPT_ADMIN_SQL = "select * from accounts where login <> 'admin'"

EXISTING_LOGIN_REQUESTS_SQL = """
select r.request_id, r.login,
       (select count(*) from accounts a where a.login = r.login) as match_count
from account_requests r
"""

DUPLICATE_LOGINS_SQL = """
select login, count(*) as row_count, count(*) filter (where is_admin) as admin_rows
from accounts where login is not null group by login having count(*) >= 2
"""

LOGIN_CASE_COLLISIONS_SQL = """
with n as (select lower(regexp_replace(login, '^[ \\t]+|[ \\t]+$', '', 'g')) as normalized_login,
                  login from accounts where login is not null)
select normalized_login, count(distinct login) as variants, count(*) as rows
from n group by normalized_login having count(distinct login) >= 2
"""

ADD_ACCOUNTS_SQL = """
select request_id, login,
       coalesce(token is not null and token_repeat is not null and token = token_repeat
                and (login is null or length(login) <= 255), false) as accepted
from account_requests
"""

DELETE_ACCOUNTS_SQL = """
select * from accounts a
where login is null or not exists (select 1 from account_removals r where r.login = a.login)
"""

REPLAY_ACCOUNT_CHANGES_SQL = """
with r as (select login, max(requested_at) as at from account_removals where login is not null group by login),
a as (select login, token, is_admin, timestamptz '0001-01-01' as at from accounts
      union all
      select login, token, false, requested_at from account_requests
      where token = token_repeat and (login is null or length(login) <= 255))
select login, token, is_admin from a
where not exists (select 1 from r where r.login = a.login and r.at >= a.at)
"""
