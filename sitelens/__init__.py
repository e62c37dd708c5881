"""sitelens: clinical-trial operations reporting on Spark.

The library rebuilds a set of nightly reporting tables from raw site, visit,
registry, data-query, contract and planning-system tables:

* an enriched site-detail table of site milestones and monitoring visits,
* red/amber/green indicators per project (visit-report backlog, change
  orders, investigator payments, data-query ageing, data-entry lag),
* a project scorecard built from the planning system's rating history,

plus data-quality checks, streaming variants and scheduled jobs around them.
Every computation is a lazy DataFrame plan; nothing is evaluated until a sink
or an action is called.
"""

from sitelens.params import RunParams

__all__ = ["RunParams"]
