"""Layer builders, the end-to-end job and the landing-zone reports."""
