"""Control tables (trading calendar, work queue and alert run log) and their audits."""
