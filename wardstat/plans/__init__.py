"""The encounter domain: cleaning, enrichment, KPIs, insights, audits and jobs."""
