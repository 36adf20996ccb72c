"""Column helpers: pure ``Column -> Column`` expressions built from Spark functions."""

from bizlens.functions.timefn import (
    epoch_ntz, day_of, elapsed_seconds, epoch_ms_to_instant, epoch_ms_to_seconds,
    minute_bucket_seconds, months_apart, month_start, ntz_from_epoch_seconds,
    wall_clock_date, week_start, whole_hours_between,
)
from bizlens.functions.numeric import (
    bucketize, ceil_units, money_sum, equal_width_bin, format_percent, position_label,
    round_half_even, row_sum, safe_ratio,
)
from bizlens.functions.distributions import (
    normal_cdf, normal_two_sided_p, student_t_two_sided_p, upper_normal_p,
)
