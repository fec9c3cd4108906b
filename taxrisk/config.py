"""Run parameters shared by every job.

All business constants live here so that a run over another period or state
changes one object, not the jobs. Dates are inclusive bounds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# State VAT revenue codes that count as ICMS payments.
ICMS_REVENUE_CODES = (
    1449, 1465, 1473, 1554, 1570, 1589, 1597, 1600, 1643, 1651, 1716, 1724, 1732, 1740,
    1759, 1767, 1783, 1791, 2140, 2496, 2526, 2534, 3000, 3050, 3662, 4383, 7110, 7137, 9687, 9784,
)

# Risk tiers, most to least severe; the order is the business sort order.
RISK_TIERS = ("CRÍTICO", "ALTO", "MÉDIO", "BAIXO")
# Indication tiers, with the tier of companies without current indications last.
INDICATION_TIERS = ("CRÍTICO", "ALTO", "MÉDIO", "BAIXO", "SEM_INDICIOS")
# Indication codes per category of irregularity.
INDICATION_CATEGORIES = {
    "docs_fiscais": (1, 4, 8, 17),
    "relacionamentos": (2, 9, 13, 14),
    "declaracoes": (3, 6, 7, 10, 11, 12, 15, 18),
    "cadastro": (5, 16),
}
# Alert levels by priority number 1..5.
ALERT_LEVELS = ("AÇÃO IMEDIATA", "MUITO URGENTE", "URGENTE", "PRIORIDADE ALTA", "MONITORAR")
# Probability bands of the wide model, highest first.
PROBABILITY_BANDS = ("MUITO ALTO", "ALTO", "MÉDIO", "BAIXO", "MUITO BAIXO")
# Cancellation-risk classes of the compact model, lowest first.
CANDIDATE_CLASSES = ("BAIXO", "MÉDIO", "ALTO", "MUITO ALTO", "CRÍTICO")


def _period(d: dt.date) -> int:
    return d.year * 100 + d.month


@dataclass(frozen=True)
class RiskConfig:
    """Reference date, windows and thresholds of a run."""

    as_of: dt.date = dt.date(2025, 12, 31)
    # First day of the case window (60 calendar months ending at as_of).
    case_window_start: dt.date = dt.date(2021, 1, 1)
    # First period of the activity features (returns, payments, invoices...).
    feature_since: int = 202301
    # First year of employment links counted.
    employment_since_year: int = 2023
    home_state: str = "SC"
    revenue_codes: tuple[int, ...] = ICMS_REVENUE_CODES
    # Rule score: component weights.
    weight_behaviour: str = "0.25"
    weight_credit: str = "0.35"
    weight_indications: str = "0.40"
    # Fixed tier cut-offs on score_total.
    tier_cutoffs: tuple[int, int, int] = (70, 50, 30)
    # Percentiles that recalibrate the tiers.
    recalibration_percentiles: tuple[float, float, float] = (0.95, 0.90, 0.75)
    # Indication summary: scores at or above these are severe / critical.
    severe_indication_score: int = 50
    critical_indication_score: int = 80
    # Training negatives drawn from never-cancelled active companies.
    max_training_negatives: int = 50000
    seed: int = 42
    test_fraction: float = 0.2

    @property
    def period_end(self) -> int:
        return _period(self.as_of)

    @property
    def credit_12m_start(self) -> int:
        return _months_back(self.as_of, 11)

    @property
    def credit_60m_start(self) -> int:
        return _period(self.case_window_start)


def _months_back(d: dt.date, n: int) -> int:
    y, m = d.year, d.month - n
    while m <= 0:
        m += 12
        y -= 1
    return y * 100 + m


DEFAULT_CONFIG = RiskConfig()
