"""Publishing the history to a reporting database over JDBC.

Connection settings are the caller's: URL, table, credentials and the driver
class are parameters, so any database with a JDBC driver on the classpath
works. Each task writes its partition in its own transaction, so an append is
not atomic across the whole table. :func:`sync_history` is: its tasks write to a
staging table, from which the database itself applies all changes at once.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright.operators.changes import DELETE, INSERT, UPDATE, row_changes
from stockwright.operators.joins import rows_without_key

log = logging.getLogger(__name__)


def _options(url: str, table: str, user: str | None, password: str | None,
             driver: str | None, extra: dict | None) -> dict:
    if not table:
        raise ValueError("a target table name is required")
    opts = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update(extra or {})
    return opts


def append_table(df: DataFrame, url: str, table: str, user: str | None = None,
                 password: str | None = None, driver: str | None = None,
                 options: dict | None = None) -> int:
    """Append every row of ``df`` to the table; returns the rows counted before writing.

    Running twice appends twice. ``options`` passes JDBC settings such as
    ``batchsize`` or ``numPartitions`` through.
    """
    opts = _options(url, table, user, password, driver, options)
    n = df.count()
    log.info("appending %d rows to %s", n, table)
    df.write.format("jdbc").options(**opts).mode("append").save()
    return n


#: Connections that read a database table at once, unless the caller says otherwise.
READERS = 16


def quoted(name: str, url: str = "") -> str:
    """A column's name as the database of a URL needs it: Spark creates tables with exactly these names."""
    return f"`{name}`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else f'"{name}"'


def date_ranges(first: dt.date | None, last: dt.date | None, parts: int, outside: bool = True,
                url: str = "") -> list[str]:
    """SQL conditions that cut a table into ``parts`` ranges of days; every row meets exactly one.

    Without ``outside`` rows dated before ``first`` or after ``last`` meet none,
    for readers that can't use them. Undated rows are a range of their own.
    """
    column = quoted("RecordDate", url)
    undated = f"{column} IS NULL"
    if first is None or last is None:
        return [undated, f"{column} IS NOT NULL"] if outside else [undated]
    days = (last - first).days + 1
    parts = max(1, min(parts, days))
    starts = [first + dt.timedelta(days * k // parts) for k in range(parts)] + [last + dt.timedelta(1)]
    ranges = [[f"{column} >= '{low}'", f"{column} < '{high}'"] for low, high in zip(starts, starts[1:])]
    if outside:
        ranges[0] = ranges[0][1:]
        ranges[-1] = ranges[-1][:-1]
    return [undated, *[" AND ".join(r) or f"{column} IS NOT NULL" for r in ranges]]


def read_table(spark: SparkSession, url: str, table: str, user: str | None = None,
               password: str | None = None, driver: str | None = None,
               options: dict | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Read a database table (column pruning reaches the database query).

    With ``predicates`` each condition is read by a task over its own connection;
    without, one connection reads the whole table.
    """
    opts = _options(url, table, user, password, driver, options)
    if predicates is None:
        return spark.read.format("jdbc").options(**opts).load()
    own = {k: str(v) for k, v in opts.items() if k not in ("url", "dbtable")}
    return spark.read.jdbc(url, table, predicates=predicates, properties=own)


def _dates_of(history: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    return tuple(history.agg(F.min("RecordDate"), F.max("RecordDate")).first())


def append_new_keys(df: DataFrame, url: str, table: str, user: str | None = None,
                    password: str | None = None, driver: str | None = None,
                    options: dict | None = None, readers: int = READERS) -> int:
    """Append only rows whose (item, warehouse, day) the table does not hold yet.

    The keys of the table are read over so many connections, a range of days each;
    days that ``df`` doesn't have are not read. Repeated rows with a new key are all appended; a null date matches a null
    date. A rerun after a successful append adds nothing. Returns the rows
    appended, counted while writing.
    """
    ranges = date_ranges(*_dates_of(df), readers, outside=False, url=url)
    existing = read_table(df.sparkSession, url, table, user, password, driver, options, ranges)
    new_rows = rows_without_key(S.project_history(df), existing, S.HISTORY_KEY)
    seen = Observation("appended")
    counted = new_rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    opts = _options(url, table, user, password, driver, options)
    counted.write.format("jdbc").options(**opts).mode("append").save()
    n = seen.get["rows"]
    log.info("appended %d new rows to %s", n, table)
    return n


def publish_history(history: DataFrame, url: str, table: str, **connection) -> int:
    """Append the history, in canonical columns, to the reporting table."""
    return append_table(S.project_history(history), url, table, **connection)


def history_changes(table: DataFrame, history: DataFrame) -> DataFrame:
    """The rows to insert, update and delete so that a reporting table equals the history."""
    return row_changes(S.project_history(table), S.project_history(history), S.HISTORY_KEY, S.HISTORY_COLUMNS)


def apply_staged_changes(connection, table: str, staging: str, url: str = "") -> None:
    """Apply the changes of a staging table to the reporting table, all of them or none.

    ``connection`` is an open DB-API connection to the database. Changed rows are
    deleted by their key, then inserted with their new values. ``url`` tells how the
    database quotes names.
    """
    keys = [quoted(k, url) for k in S.HISTORY_KEY]
    same = " AND ".join(f"({table}.{k} = s.{k} OR ({table}.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    columns, action = ", ".join(quoted(c, url) for c in S.HISTORY_COLUMNS), quoted("action", url)
    cursor = connection.cursor()
    try:
        cursor.execute(f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{action} <> '{INSERT}' AND {same})")
        cursor.execute(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE {action} <> '{DELETE}'")
        connection.commit()
    except Exception:
        connection.rollback()
        raise


def sync_history(history: DataFrame, connection, url: str, table: str, user: str | None = None,
                 password: str | None = None, driver: str | None = None,
                 options: dict | None = None, readers: int = READERS) -> dict[str, int]:
    """Bring the reporting table in line with a corrected history; returns the rows changed per action.

    The table is read in parallel and compared on the cluster, and only the
    changes are written, to a staging table of this run. ``connection``, a DB-API
    connection to the same database outside autocommit, then applies them in one
    transaction, so readers never see half of them, and a run that stops before
    that has changed nothing. A second run finds no changes.
    """
    spark = history.sparkSession
    login = (user, password, driver, options)
    current = read_table(spark, url, table, *login, date_ranges(*_dates_of(history), readers, url=url))
    staging = f"{table}_changes_{uuid.uuid4().hex[:12]}"
    seen = Observation("changes")
    changes = history_changes(current, history).observe(
        seen, *[F.count_if(F.col("action") == a).alias(a) for a in (INSERT, UPDATE, DELETE)])
    changes.write.format("jdbc").options(**_options(url, staging, *login)).mode("error").save()
    counts = seen.get
    if any(counts.values()):
        apply_staged_changes(connection, table, staging, url)
    connection.cursor().execute(f"DROP TABLE {staging}")
    connection.commit()
    log.info("changed %s in %s", counts, table)
    return counts
