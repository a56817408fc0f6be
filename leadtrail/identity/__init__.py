"""Identity resolution across emails, phone numbers and CRM prospects."""
