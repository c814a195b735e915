"""The CRM layer: staging, models, funnel, audits, analytics, quality rules and jobs."""
