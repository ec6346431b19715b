"""Write control evidence and build reports from it for dashboards and auditors."""
