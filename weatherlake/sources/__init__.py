"""Sources and sinks: the landing folder, API pages and the remote feed API."""
