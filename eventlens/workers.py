"""Python code that runs inside Spark tasks travels with the tasks.

Modules whose functions or classes run on executors (pandas UDFs, the
table-aggregate UDTF, the feed data source, state functions, the Avro
fallback decoder) register here so that cloudpickle ships their code by
value.  Executors then need PySpark, pandas and pyarrow, but not this
package installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
