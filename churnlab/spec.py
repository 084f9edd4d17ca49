"""Panel description and the business constants of the churn problem."""

from __future__ import annotations

from dataclasses import dataclass

# Payoff of contacting one customer: a customer about to leave in two
# months (BAJA+2) who is retained is worth 780,000; every other contact
# costs 20,000.  The break-even probability is 20,000 / 800,000.
PAYOFF_HIT = 780_000
PAYOFF_MISS = -20_000
BREAK_EVEN = 0.025

# Label values of the three-way churn label.
CONTINUA = "CONTINUA"
BAJA1 = "BAJA+1"
BAJA2 = "BAJA+2"
LABELS = (CONTINUA, BAJA1, BAJA2)

# Default seed of the keyed uniform draws.
DEFAULT_SEED = 537919


@dataclass(frozen=True)
class PanelSpec:
    """Names of the key and label columns of a panel.

    ``period`` holds YYYYMM integers; all period arithmetic goes through the
    ordinal ``year * 12 + month`` so that a year end is not a gap.
    """

    entity: str = "numero_de_cliente"
    period: str = "foto_mes"
    label: str = "clase_ternaria"

    @property
    def key(self) -> list[str]:
        return [self.entity, self.period]


DEFAULT = PanelSpec()


def months_between(first: int, last: int, exclude: tuple[int, ...] = ()) -> list[int]:
    """YYYYMM periods from ``first`` to ``last`` inclusive, minus ``exclude``."""
    out = []
    y, m = divmod(first, 100)
    while y * 100 + m <= last:
        p = y * 100 + m
        if p not in exclude:
            out.append(p)
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out
