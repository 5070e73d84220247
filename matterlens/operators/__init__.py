"""Report operators: functions from DataFrames to a lazy DataFrame.

``cleaning`` repairs the raw extract; ``quality`` audits raw tables; ``kpis``,
``dashboard``, ``profiling`` and ``pipeline`` compute reports over cleaned
tables; ``forecast`` and ``risk`` fit the demand and completion models.
"""
