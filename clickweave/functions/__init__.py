"""Column expressions shared by the operators."""

from clickweave.functions.events import (
    END_SESSION,
    FUNNEL_STEPS,
    STATES,
    STEP_LABELS,
    event_param,
    parse_flag,
    state_code,
)
from clickweave.functions.dates import epoch_micros_to_local_date, month_end, week_ending_sunday
from clickweave.functions.money import money_sum

__all__ = [
    "END_SESSION",
    "FUNNEL_STEPS",
    "STATES",
    "STEP_LABELS",
    "epoch_micros_to_local_date",
    "event_param",
    "money_sum",
    "month_end",
    "parse_flag",
    "state_code",
    "week_ending_sunday",
]
