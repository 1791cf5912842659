"""Column expressions and distribution functions."""

from fundlens.functions.distributions import f_upper_p, regularized_beta, t_two_sided_p
from fundlens.functions.expressions import (INF, STUDY_END, STUDY_START, day_distance,
                                            finite_nonzero, in_window, is_finite,
                                            is_quarter_end, log_size, nan_to_null,
                                            position_value, r_ifelse, r_ratio,
                                            round_half_away, round_half_even,
                                            signed_log10)

__all__ = ["INF", "STUDY_END", "STUDY_START", "day_distance", "f_upper_p",
           "finite_nonzero", "in_window", "is_finite", "is_quarter_end", "log_size",
           "nan_to_null", "position_value", "r_ifelse", "r_ratio",
           "regularized_beta", "round_half_away", "round_half_even", "signed_log10",
           "t_two_sided_p"]
