"""The published reports: the nightly run, the daily risk report, detail sheets and workbooks."""
