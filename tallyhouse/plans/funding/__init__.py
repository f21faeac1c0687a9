"""Start-up funding analysis: investment by market and funding type, and its returns."""
