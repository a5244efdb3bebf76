from tillroll.cli import main
from tillroll.llm.reports import REPORTS

if __name__ == "__main__":
    main(offered={report.__name__: report for report in REPORTS})
