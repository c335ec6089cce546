"""Data quality checks that find issues in the source sheets and measure their impact on metrics."""
