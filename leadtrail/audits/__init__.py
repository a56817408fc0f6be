"""Report audits for excluded records, double counting and retroactive changes."""
