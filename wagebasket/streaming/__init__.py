"""Structured Streaming jobs over the price feed and payroll reports."""

from wagebasket.streaming.feeds import (late_rows, read_feed, stream_annual_prices,
                                        stream_annual_wages, stream_observation_sink, stream_report_versions,
                                        stream_weekly_prices_with_quarantine)

__all__ = ["late_rows", "read_feed", "stream_annual_prices", "stream_annual_wages",
           "stream_observation_sink", "stream_report_versions", "stream_weekly_prices_with_quarantine"]
