"""End-to-end warehouse jobs: bootstrap, build, daily refresh and change validation."""
