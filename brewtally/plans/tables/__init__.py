"""The eleven core tables: eight cleaned feeds, two KPI tables and the customer profiles."""
