"""The flight model: fact table, staging view, core table, marts, reports and audits."""
