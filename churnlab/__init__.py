"""churnlab: churn analytics on entity x period panels, written for Spark.

A panel holds one row per entity (customer) and period (month).  The
library derives churn labels from which rows exist, repairs and monitors
the data, builds history features with window functions, samples and
splits reproducibly, fits MLlib tree ensembles, measures contact lists by
profit and segments customers.  Every public function takes and returns
DataFrames so that Catalyst plans the whole chain.
"""

from churnlab.spec import PanelSpec, PAYOFF_HIT, PAYOFF_MISS, BREAK_EVEN

__all__ = ["PanelSpec", "PAYOFF_HIT", "PAYOFF_MISS", "BREAK_EVEN"]
