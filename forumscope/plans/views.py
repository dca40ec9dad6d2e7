"""SQL queries over DataFrames using temporary views."""

import threading

from pyspark.sql import DataFrame

# Prevents another thread from replacing a view before the query has been resolved against it.
_TEMP_VIEW_LOCK = threading.Lock()


def run_sql(query: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword, then run ``query``.

    The views remain registered in the session for later queries.
    """
    with _TEMP_VIEW_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return next(iter(views.values())).sparkSession.sql(query)
