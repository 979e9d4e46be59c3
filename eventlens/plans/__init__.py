"""The jobs, grouped by the input they read: ``clickstream`` (typed and raw
clicks), ``words`` (text lines), ``sensors`` (sensor feed), ``orders``
(order topic), ``activity`` (activity topic), ``hospital`` (hospital event
topic), ``students`` (Avro topic) and ``members`` (CSV export).  Each
``*_sql`` module beside them states in DuckDB SQL what its jobs return."""
