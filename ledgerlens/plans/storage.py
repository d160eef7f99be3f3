"""Scans by table name, CSV export and temporary tables over a data directory.

``table_scan`` addresses a raw table by name after registering the data
directory's tables with the session.  ``csv_sink`` exports the raw game list
as a headed CSV folder and reads it back with its declared types, so NULL
and empty text survive the trip.  ``temp_table`` fills a session table from
a query (drop if present, create, insert the query's rows) and reads it by
name.  The ``*_SQL`` constants state each result in SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning, recommend
from ledgerlens.plans import rental as rental_plans
from ledgerlens.session import new_run_dir
from ledgerlens.sources.files import read_csv_table, read_positional, write_csv_table
from ledgerlens.sources.schemas import CALL_LOG, GAME_SALES
from ledgerlens.sources.tables import read_table, register_tables, replace_temp_table


def table_scan(spark: SparkSession, data_dir: str, name: str = "shop_order_items") -> DataFrame:
    """Every row of table ``name``, read through the session's table names."""
    register_tables(spark, data_dir, [name])
    return spark.table(name)


def csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw game list as a headed CSV folder (no index column) and
    return it as read back from the files."""
    out = out_dir or new_run_dir(spark, "csv_sink")
    path = os.path.join(out, "game_sales_csv")
    write_csv_table(read_table(spark, data_dir, "game_sales"), path)
    return read_csv_table(spark, path, GAME_SALES)


def read_game_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a game list export (a headed CSV) with the raw table's types.

    Every text that spreadsheet and data-frame tools write for a missing
    value (``N/A``, ``NaN``, an empty field, ...) becomes NULL; numbers that
    do not parse become NULL instead of failing the read.
    """
    return read_csv_table(spark, path, GAME_SALES, cleaning.MISSING_TEXTS)


def read_call_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a call log sheet export by column position: the twelve columns
    under its one header row get the call log's names, whatever the header
    says, and stay text until ``typed_calls`` types them."""
    return read_positional(spark, path, CALL_LOG.names)


def temp_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill the session table ``rental_facts`` from the rental facts query and
    read it back by name, as later statements of a script would."""
    out = out_dir or new_run_dir(spark, "temp_table")
    rental, inventory, film = (read_table(spark, data_dir, t) for t in ("rental", "inventory", "film"))
    replace_temp_table(recommend.rental_facts(rental, inventory, film), "rental_facts", os.path.join(out, "rental_facts"))
    return spark.sql("SELECT * FROM rental_facts")


TABLE_SCAN_SQL = "SELECT * FROM shop_order_items"
CSV_SINK_SQL = "SELECT * FROM game_sales"
TEMP_TABLE_SQL = rental_plans.RENTAL_FACTS_SQL
