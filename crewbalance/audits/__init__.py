"""Data quality audits that find input errors and measure their impact on the reports."""
