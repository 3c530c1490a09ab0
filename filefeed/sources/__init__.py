"""Readers: landing tables, folder trees and remote stores."""
